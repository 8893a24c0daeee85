"""Score texts with an n-gram language model stored in a log-frequency Bloom filter.

Tokens are ASCII-lowercased words followed by an end-of-text token, which also serves as the history
of a text's first word. Every n-gram in the training texts is counted. Smoothing uses absolute
discounting by one, so singleton n-grams drop to zero and need no storage. The filter stores the
discounted count of every other n-gram, and the sum of those counts for each history (its mass).
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64, zeroifnull

from tallygate.llm import bloom, packed
from tallygate.llm.arrays import (
    roll_left,
    binary_array,
    to_byte_buffer,
    chain,
    concat_ranges,
    runs,
)
from tallygate.llm.batches import (
    Batches,
    map_batches,
    map_large_groups,
    slice_batches,
    apply_arrow_udf,
)
from tallygate.llm.packed import Records
from tallygate.llm.rows import join_results, materialize_with_shuffle_cleanup, row_key
from tallygate.llm.terms import HEAD_BYTES, count_terms, sum_over_terms
from tallygate.llm.words import Words, split_words
from tallygate.operators.joins import MAX_BROADCAST_BYTES
from tallygate.operators.reshape import union_with_label
from tallygate.session import create_local_dataframe

ORDER = 2
SHARD_TEXT_BYTES = 8 * 2**20
LOT_TEXT_BYTES = 4 * 2**20

# Cap the interpolation weight so that lower orders still contribute after quantisation.
_MAX_WEIGHT = 0.9
_TOTAL_TOKENS_KEY = np.uint64(0)

# An n-gram is shuffled as its history's fingerprint, which compresses well, and 32 bits of its
# last token. Two reserved `ending` values mark a unigram and a history's mass.
_ALONE, _MASS = 0, 1
_NGRAM_FIELDS = {"history": np.uint64, "ending": np.uint32, "count": np.int32}
_ENTRY_FIELDS = {"key": np.uint64, "count": np.int64}
_PROBE_FIELDS = {"probes": np.uint64}
_PROBE_RESPONSE_SCHEMA = "shard long, lot long, levels binary"
_MODEL_METADATA_SCHEMA = "shard_count long, size_bytes long, order int, tokens long"


@dataclass(frozen=True)
class NgramModel:
    """A materialized DataFrame of Bloom filter shards and the metadata needed to query them."""

    shards: DataFrame
    shard_count: int
    size_bytes: int
    order: int
    tokens: int

    def save(self, folder: str) -> None:
        """Write the model to a new folder for reuse across Spark sessions."""
        self.shards.write.parquet(f"{folder}/shards")
        metadata = (self.shard_count, self.size_bytes, self.order, self.tokens)
        create_local_dataframe(
            self.shards.sparkSession, [metadata], _MODEL_METADATA_SCHEMA
        ).write.parquet(f"{folder}/shape")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "NgramModel":
        """Load a model written by `save`."""
        metadata = spark.read.parquet(f"{folder}/shape").first()
        return cls(spark.read.parquet(f"{folder}/shards"), **metadata.asDict())


def split_tokens(texts: pa.Array) -> Words:
    """Split each text into lowercased words followed by a zero-length end-of-text token."""
    words = split_words(texts, lower=True)
    text_ends = words.offsets[1:]
    end_byte_offsets = np.append(words.starts, len(words.data))[text_ends]
    starts, ends = (
        np.insert(bounds, text_ends, end_byte_offsets)
        for bounds in (words.starts, words.ends)
    )
    return Words(
        words.data, starts, ends, words.offsets + np.arange(len(words.offsets))
    )


def train(
    docs: DataFrame,
    order: int = ORDER,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
    text_column: str = "text",
) -> NgramModel:
    """Train on all n-grams up to `order`. Null texts are treated as empty; duplicate rows all count.

    The filter has one shard per `shard_text_bytes` of text per order. Each shard is sized for its
    entries, so the error rate is independent of corpus size.
    """
    texts_df = docs.select(col(text_column).cast("string").alias("text"))
    text_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    shard_count = max(1, math.ceil(order * text_bytes / shard_text_bytes))
    partition_ngrams = partial(_partition_ngrams, order=order, shards=shard_count)
    discount_counts = partial(_discount_counts, shards=shard_count)
    ngrams_df = map_batches(texts_df, partition_ngrams, packed.schema(_NGRAM_FIELDS))
    entries_df = map_large_groups(
        ngrams_df, "group", discount_counts, packed.schema(_ENTRY_FIELDS)
    )
    shards_df = materialize_with_shuffle_cleanup(
        map_large_groups(
            entries_df, "group", _build_shard, "shard long, words binary, tokens long"
        )
    )
    size_bytes, total_tokens = shards_df.agg(
        F.sum(F.length("words")), F.sum("tokens")
    ).first()
    return NgramModel(
        shards_df.drop("tokens"), shard_count, size_bytes or 0, order, total_tokens or 0
    )


def score(
    docs: DataFrame,
    model: NgramModel,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add `score`, the log10 probability of each full text. Null texts are treated as empty.

    The filter is broadcast if it fits in `max_broadcast_bytes`. Otherwise the probe keys are
    shuffled to its shards, with the same result. A model trained on no texts always scores zero.
    """
    text = col(text_column).cast("string")
    order, total_tokens = model.order, model.tokens
    if model.size_bytes > max_broadcast_bytes:
        key = row_key(docs, id_column, text_column)
        keyed_df = docs.select(key, text).toDF("key", "text")
        return join_results(docs, key, _score_with_sharded_lookup(keyed_df, model))

    shards = [bloom.EMPTY_SHARD] * model.shard_count
    for shard_id, shard_bytes in model.shards.toLocalIterator():
        shards[shard_id] = np.frombuffer(shard_bytes, np.uint64)
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(
        bloom.LogFrequencyFilter.of(shards)
    )

    def score_batch(texts: pa.Array) -> pa.Array:
        words = split_tokens(texts)
        levels = broadcast_filter.value.levels(_build_probe_keys(words, order))
        return _compute_log_probabilities(levels, words.counts, order, total_tokens)

    return docs.withColumn("score", apply_arrow_udf(score_batch, text, "double"))


def unigram_baseline(
    docs: DataFrame,
    is_training: Column,
    head_bytes: int = HEAD_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Score texts with an exact add-one unigram model trained on rows where `is_training` is true.

    Adds `n_tokens`, `n_known` (tokens seen in training), `train_tokens` (total training tokens) and
    `base_score`. Null texts are treated as empty, and ids may be null or duplicated.
    """
    key = row_key(docs, id_column, text_column)
    text = col(text_column).cast("string")
    keyed_df = docs.select(key, text, is_training).toDF("key", "text", "trained")
    counts_df = materialize_with_shuffle_cleanup(
        count_terms(keyed_df.drop("key"), split_tokens)
    )
    total_tokens, vocab_size = counts_df.selectExpr(
        "ifnull(sum(trained), 0)", "count_if(trained > 0)"
    ).first()
    term_values_df = counts_df.selectExpr(
        "term",
        "occurrences",
        "sign(trained) AS known",
        "log10(trained + 1) AS log_count",
    )
    log_total = math.log10(total_tokens + vocab_size + 1)
    scores_df = sum_over_terms(
        keyed_df, split_tokens, term_values_df, head_bytes
    ).select(
        "key",
        col("terms").alias("n_tokens"),
        col("known").cast("long").alias("n_known"),
        lit(total_tokens).cast("long").alias("train_tokens"),
        (col("log_count") - col("terms") * log_total).alias("base_score"),
    )
    return join_results(docs, key, scores_df)


def _hash_ngrams(words: Words, order: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each token's (history, ending) hashes per order. Chaining them gives the n-gram key."""
    token_hashes = words.fingerprints()
    endings = np.maximum(token_hashes.astype(np.uint32), _MASS + 1)
    ngrams = [(token_hashes + 1, np.full_like(endings, _ALONE))]
    while len(ngrams) < order:
        ngrams.append((roll_left(chain(*ngrams[-1]), -1), endings))
    return ngrams


def _full_history_tokens(token_counts: np.ndarray, order: int) -> list[np.ndarray]:
    """Return a mask per order of tokens whose history does not cross the start of their text."""
    positions = concat_ranges(0, token_counts)
    return [positions >= length - 2 for length in range(1, order + 1)]


def _sum_counts_by_key(records: Records) -> Records:
    """Group records by key and sum their counts."""
    sort_order = np.argsort(records["key"])
    starts, _ = runs(records["key"][sort_order])
    counts = np.add.reduceat(records["count"][sort_order], starts, dtype=np.int64)
    return packed.take(records, sort_order[starts]) | {"count": counts}


def _sum_ngram_counts(grams: Records) -> Records:
    """Sum counts per n-gram, keeping n-grams with the same history adjacent."""
    summed = _sum_counts_by_key(grams | {"key": grams["history"] ^ grams["ending"]})
    return {name: summed[name] for name in _NGRAM_FIELDS}


def _partition_ngrams(batches: Batches, order: int, shards: int) -> Batches:
    def extract_ngrams(rows: pa.RecordBatch) -> Records:
        words = split_tokens(rows["text"])
        parts = [
            {"history": history[mask], "ending": ending[mask], "count": mask[mask]}
            for (history, ending), mask in zip(
                _hash_ngrams(words, order), _full_history_tokens(words.counts, order)
            )
        ]
        return packed.concatenate([_sum_ngram_counts(parts[0]), *parts[1:]])

    for ngrams in map(
        _sum_ngram_counts,
        packed.coalesce_records(map(extract_ngrams, slice_batches(batches, "text"))),
    ):
        shard_ids = bloom.assign_shards(ngrams["history"] ^ ngrams["ending"], shards)
        yield packed.pack(ngrams | {"group": shard_ids}, _NGRAM_FIELDS)


def _discount_counts(_shard: int, batches: Batches, shards: int) -> Batches:
    """Yield a group's discounted counts and its partial sums of history mass and total tokens."""
    ngrams = packed.reduce_batches(batches, _NGRAM_FIELDS, _sum_ngram_counts)
    unigram_counts = ngrams["count"][ngrams["ending"] == _ALONE]
    repeated = packed.take(ngrams, ngrams["count"] > 1)
    higher_order = packed.take(repeated, repeated["ending"] != _ALONE)
    parts = [
        {
            "key": chain(repeated["history"], repeated["ending"]),
            "count": repeated["count"] - 1,
        },
        {
            "key": chain(higher_order["history"], _MASS),
            "count": higher_order["count"] - 1,
        },
        {
            "key": np.full(len(unigram_counts), _TOTAL_TOKENS_KEY),
            "count": unigram_counts,
        },
    ]
    entries = _sum_counts_by_key(packed.concatenate(parts))
    yield packed.pack(
        entries | {"group": bloom.assign_shards(entries["key"], shards)}, _ENTRY_FIELDS
    )


def _build_shard(shard: int, batches: Batches) -> Batches:
    entries = packed.reduce_batches(batches, _ENTRY_FIELDS, _sum_counts_by_key)
    shard_bytes = bloom.build_shard(entries["key"], entries["count"]).tobytes()
    total_tokens = entries["count"][entries["key"] == _TOTAL_TOKENS_KEY].sum()
    yield pa.record_batch(
        {"shard": [shard], "words": [shard_bytes], "tokens": [total_tokens]}
    )


def _build_probe_keys(words: Words, order: int) -> np.ndarray:
    """Return each token's unigram key, then its n-gram and history mass keys per higher order."""
    unigrams, *higher_orders = _hash_ngrams(words, order)
    keys = [
        chain(history, suffix)
        for history, ending in higher_orders
        for suffix in (ending, _MASS)
    ]
    return np.column_stack([chain(*unigrams), *keys]).ravel()


def _compute_log_probabilities(
    levels: np.ndarray, token_counts: np.ndarray, order: int, tokens: int
) -> pa.Array:
    """Compute each text's log10 probability from the filter levels for `_build_probe_keys`."""
    counts = bloom.dequantise_levels(levels).reshape(-1, 2 * order - 1).T
    ngram_count = counts[0]
    probability = np.minimum((ngram_count + 1) / max(tokens, 1), 1)
    for has_history, raw_count, mass in zip(
        _full_history_tokens(token_counts, order)[1:], counts[1::2], counts[2::2]
    ):
        # An n-gram cannot be more frequent than its parts, so clamping removes most false positives.
        history_count = roll_left(ngram_count, -1)
        mass = np.minimum(mass, history_count) * has_history
        ngram_count = np.minimum(raw_count, np.minimum(mass, ngram_count))
        weight = np.minimum(mass / (history_count + 1), _MAX_WEIGHT)
        probability = (
            weight * ngram_count / np.maximum(mass, 1) + (1 - weight) * probability
        )
    text_indices = np.arange(len(token_counts)).repeat(token_counts)
    return pa.array(np.bincount(text_indices, np.log10(probability), len(token_counts)))


def _score_with_sharded_lookup(rows: DataFrame, model: NgramModel) -> DataFrame:
    """Score texts in hash groups (`lot`), shuffling their distinct probe keys to the filter shards.

    A response is one byte per key, since a group can recompute the keys it requested. The request
    and scoring stages reuse the same shuffle of the texts, which is deduplicated by row key.
    """
    total_bytes = rows.agg(F.sum(zeroifnull(octet_length("text")) + 1)).first()[0] or 1
    group_id = pmod(xxhash64("key"), lit(math.ceil(total_bytes / LOT_TEXT_BYTES)))
    partitioned_df = (
        rows.withColumn("lot", group_id)
        .repartition("lot")
        .dropDuplicates(["lot", "key"])
    )
    order = model.order
    shard_count = model.shard_count
    total_tokens = model.tokens

    def build_requests(texts: pa.Table) -> pa.Table:
        return _build_probe_requests(texts, order, shard_count)

    def score_group(texts: pa.Table, responses: pa.Table) -> pa.Table:
        return _score_text_group(texts, responses, order, shard_count, total_tokens)

    requests_df = partitioned_df.groupBy("lot").applyInArrow(
        build_requests, "shard long, lot long, probes binary"
    )
    lookup_input_df = union_with_label("turn", {0: model.shards, 1: requests_df})
    responses_df = map_large_groups(
        lookup_input_df, "shard", _lookup_probes, _PROBE_RESPONSE_SCHEMA, ["turn"]
    )
    cogrouped = partitioned_df.groupBy("lot").cogroup(responses_df.groupBy("lot"))
    return cogrouped.applyInArrow(score_group, "key long, score double")


def _build_probe_requests(texts: pa.Table, order: int, shards: int) -> pa.Table:
    """Pack a text group's sorted, distinct probe keys into one request per shard."""
    keys = np.sort(
        _build_probe_keys(split_tokens(texts["text"].combine_chunks()), order)
    )
    distinct_keys = keys[runs(keys)[0]]
    requests = packed.pack(
        {"group": bloom.assign_shards(distinct_keys, shards), "probes": distinct_keys},
        _PROBE_FIELDS,
    )
    group_ids = pa.repeat(texts["lot"][0], len(requests))
    return pa.table(
        {"shard": requests["group"], "lot": group_ids, "probes": requests["probes"]}
    )


def _lookup_probes(_shard: int, batches: Batches) -> Batches:
    """Look up each probe key's level. The shard's filter row must precede its request rows."""
    shard_filter = bloom.LogFrequencyFilter.of([bloom.EMPTY_SHARD])
    for batch in batches:
        for shard_bytes in batch["words"].drop_null():
            shard_filter = bloom.LogFrequencyFilter.of(
                [np.frombuffer(shard_bytes.as_py(), np.uint64)]
            )
        for requests in slice_batches(
            [batch.filter(batch["lot"].is_valid())], "probes"
        ):
            probes, (_, offsets) = packed.unpack(requests, _PROBE_FIELDS)[
                "probes"
            ], to_byte_buffer(requests["probes"])
            levels = binary_array(
                shard_filter.levels(probes), offsets // probes.itemsize
            )
            yield requests.select(["shard", "lot"]).append_column("levels", levels)


def _score_text_group(
    texts: pa.Table, responses: pa.Table, order: int, shards: int, tokens: int
) -> pa.Table:
    """Score a group of texts using the responses to its `_build_probe_requests` output."""
    words = split_tokens(texts["text"].combine_chunks())
    distinct_keys, inverse = np.unique(
        _build_probe_keys(words, order), return_inverse=True
    )
    request_order = np.argsort(
        bloom.assign_shards(distinct_keys, shards), kind="stable"
    )
    levels = np.empty(len(distinct_keys), np.int8)
    levels[request_order], _ = to_byte_buffer(
        responses.sort_by("shard")["levels"].combine_chunks()
    )
    scores = _compute_log_probabilities(levels[inverse], words.counts, order, tokens)
    return pa.table({"key": texts["key"], "score": scores})
