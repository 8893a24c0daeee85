"""Pipeline stages that turn raw documents into token ids, and a runner that chains them.

Each stage takes a Spark session, the previous stage's output, and the folder containing the other
input tables. All stages except `tokenize` preserve their input columns, regardless of name. Any
column may be null, long texts are not truncated, and empty input produces empty output.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from tallygate.llm import bpe, decontamination, simhash, suffix_tree, toxicity
from tallygate.llm.queries import RANK_FILE, tokenizer_path
from tallygate.scratch import materialize
from tallygate.sources.inputs import read_input

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the `labels` table.

    Null and empty texts are scored as having no words, and duplicate rows get the same prediction.
    Nothing is dropped unless both classes are present in the labels.
    """
    return toxicity.drop_toxic(
        docs, toxicity.train(docs, read_input(spark, folder, "labels"))
    )


def drop_near_duplicates(
    _spark: SparkSession, docs: DataFrame, _folder: str
) -> DataFrame:
    """Keep the document with the minimum id in each SimHash near-duplicate component.

    Null and empty texts share a component. Duplicate rows collapse to one, and null ids sort last.
    """
    return simhash.drop_near_duplicates(docs)


def cut_repeated_substrings(
    _spark: SparkSession, docs: DataFrame, _folder: str
) -> DataFrame:
    """Remove duplicate 35-word windows from the texts and update `n_chars` if present.

    Every document is kept, even if its text becomes empty. Null and empty texts are unchanged, and
    duplicate rows count as separate occurrences.
    """
    used_columns = ("doc_id", "text", "n_chars")
    internal_names = [
        name if name in used_columns else f"other_{index}"
        for index, name in enumerate(docs.columns)
    ]
    deduplicated = suffix_tree.remove_repeated_substrings(docs.toDF(*internal_names))
    if "n_chars" in internal_names:
        n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("n_chars"))
        deduplicated = deduplicated.withColumn("n_chars", n_chars)
    return deduplicated.select(internal_names).toDF(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table.

    Null and empty texts are kept, duplicate rows get the same result, and an empty benchmark drops
    nothing.
    """
    return decontamination.drop_contaminated(
        docs, read_input(spark, folder, "benchmark")
    )


def tokenize(_spark: SparkSession, docs: DataFrame, _folder: str) -> DataFrame:
    """Replace each document's text with its token `ids` and token count `n_tokens`.

    Null and empty texts produce no tokens, and duplicate rows are kept. Existing `ids` and
    `n_tokens` columns are overwritten.
    """
    encoded = bpe.encode(docs, bpe.Vocabulary.from_rank_file(tokenizer_path(RANK_FILE)))
    return encoded.withColumn("n_tokens", size("ids").cast("long")).drop("text")


def run_stages(
    spark: SparkSession, folder: str, stages: Iterable[tuple[str, Stage]]
) -> DataFrame:
    """Run the named stages in order on the `documents` table, materializing after each one."""
    docs = read_input(spark, folder, "documents")
    for _name, stage in stages:
        docs = materialize(stage(spark, docs, folder))
    return docs
