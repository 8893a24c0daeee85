"""Count tokens without encoding the corpus.

BPE never merges across pre-tokens, so a text's token count is the sum over its pre-tokens. Each
distinct pre-token in the corpus is tokenized once, and its token count is joined to per-document
pre-token frequencies. Token ids are never generated for whole documents.
"""

import json
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer, pre_tokenizers

from tallygate.llm.arrays import lengths_to_offsets
from tallygate.llm.batches import sanitize_text, apply_arrow_udf
from tallygate.llm.pretokens import split_pretokens
from tallygate.llm.rows import join_results, row_key
from tallygate.llm.terms import HEAD_BYTES, count_terms, sum_over_terms
from tallygate.llm.words import Words
from tallygate.scratch import materialize

MAX_TOKENIZER_BYTES = 64 * 2**20


@dataclass(frozen=True)
class PieceCounter:
    """Token counter for a byte-level BPE tokenizer defined in the `tokenizers` JSON format."""

    definition: str
    added_tokens: tuple[str, ...]

    @classmethod
    def from_file(cls, path: str | Path) -> "PieceCounter":
        """Load a tokenizer definition, rejecting anything other than plain byte-level BPE.

        The file only needs to be readable on the driver.
        """
        if Path(path).stat().st_size > MAX_TOKENIZER_BYTES:
            raise ValueError(f"{path} is too large to send to every worker")
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added = config["added_tokens"]
        if (
            config["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added
            )
        ):
            raise ValueError(f"{path} doesn't split texts as plain byte-level BPE does")
        return cls(definition, tuple(token["content"] for token in added))

    def split(self, texts: pa.Array) -> Words:
        """Split each text into pre-tokens, keeping each added token as a single pre-token."""
        if not any(
            pc.any(pc.match_substring(texts, added)).as_py()
            for added in self.added_tokens
        ):
            return split_pretokens(texts)
        pattern = regex.compile(r"(\L<added>)", added=self.added_tokens)
        segments = pa.array([pattern.split(text) for text in texts.to_pylist()])
        pretokens = split_pretokens(segments.values)
        is_added = pc.is_in(segments.values, pa.array(self.added_tokens))
        in_added_token = is_added.to_numpy(zero_copy_only=False).repeat(
            pretokens.counts
        )
        start_indices = np.flatnonzero(
            ~in_added_token | (pretokens.places(np.arange(len(pretokens))) == 0)
        )
        bounds = np.append(pretokens.starts[start_indices], len(pretokens.data))
        offsets = pretokens.offsets[
            lengths_to_offsets(segments.value_lengths().to_numpy())
        ]
        return Words(
            pretokens.data,
            bounds[:-1],
            bounds[1:],
            np.searchsorted(start_indices, offsets),
        )

    def count(self, pretokens: pa.Array) -> pa.Array:
        """Return the number of tokens in each pre-token."""
        encode = self._tokenizer.encode
        strings = pretokens.cast(pa.string()).to_numpy(zero_copy_only=False)
        return pa.array(
            [len(encode(s, add_special_tokens=False)) for s in strings], pa.int64()
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str | Path,
    head_bytes: int = HEAD_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add an `n_tokens` column with the token count of each full text.

    No BOS or EOS tokens are added, and a special token appearing in a text counts as one token.
    Null and empty texts have zero tokens, and invalid UTF-8 bytes count as U+FFFD. Ids may be null
    or duplicated. `head_bytes` limits the broadcast size and doesn't affect the result.
    """
    counter = docs.sparkSession.sparkContext.broadcast(
        PieceCounter.from_file(tokenizer_file)
    )

    def split(texts: pa.Array) -> Words:
        return counter.value.split(texts)

    key = row_key(docs, id_column, text_column)
    text_df = docs.select(key, sanitize_text(text_column)).toDF("key", "text")
    token_count = apply_arrow_udf(
        lambda pretokens: counter.value.count(pretokens), col("term"), "long"
    )
    vocabulary = materialize(
        count_terms(text_df.select("text"), split).withColumn("pieces", token_count)
    )
    sums = sum_over_terms(text_df, split, vocabulary, head_bytes)
    return join_results(
        docs, key, sums.select("key", col("pieces").cast("long").alias("n_tokens"))
    )
