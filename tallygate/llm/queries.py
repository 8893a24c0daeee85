"""Queries that run the text operators with production settings.

Each query takes a Spark session and the folder containing the `documents`, `labels`, `embeddings`,
`pages` and `benchmark` tables. Long texts and id lists are returned as digests.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    crc32,
    format_string,
    length,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    trim,
)

from tallygate.llm import (
    bpe,
    decontamination,
    html_text,
    language_model,
    simhash,
    suffix_array,
    suffix_tree,
    token_counts,
    top_k,
    toxicity,
)
from tallygate.sources.inputs import read_input

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512
NEIGHBOURS = 20
VECTOR_SCALE = 64


def tokenizer_path(filename: str, tokenizer_folder: str | None = None) -> str:
    """Return the path to a file in `tokenizer_folder`, falling back to `$TOKENIZER_DIR`."""
    return os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], filename)


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate passages of 50+ words; return word counts and a digest per document."""
    return _summarize_deduplication(
        suffix_array.remove_repeated_passages(_read_documents(spark, folder))
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate 35-word windows; return word counts and a digest per document."""
    return _summarize_deduplication(
        suffix_tree.remove_repeated_substrings(_read_documents(spark, folder))
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log10 probability and unigram baseline, training on 6 of 7 folds."""
    docs = _read_documents(spark, folder).withColumn("held_out", _assign_fold(7) == 2)
    model = language_model.train(docs.filter("NOT held_out"))
    scores = language_model.score(docs, model).select("doc_id", "held_out", "score")
    baseline = language_model.unigram_baseline(docs, ~col("held_out"))
    baseline_columns = ["n_tokens", "n_known", "train_tokens", "base_score"]
    joined = scores.join(baseline.select("doc_id", *baseline_columns), "doc_id")
    return joined.select("doc_id", "held_out", *baseline_columns, "score")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity probability, training on the labels of 4 of 5 folds."""
    docs = _read_documents(spark, folder)
    model = toxicity.train(
        docs, read_input(spark, folder, "labels").filter(_assign_fold(5) != 0)
    )
    return toxicity.score(docs, model).select(
        "doc_id",
        (_assign_fold(5) == 0).alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbours of every 20th embedding by quantised inner product."""
    quantised = top_k.quantise(col("embedding"), VECTOR_SCALE).alias("embedding")
    vectors = read_input(spark, folder, "embeddings").select("vec_id", quantised)
    return top_k.top_k(vectors.filter("vec_id % 20 = 0"), vectors, NEIGHBOURS)


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate component."""
    return simhash.find_near_duplicates(_read_documents(spark, folder)).select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def document_token_counts(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag those over the 512-token context limit."""
    docs = _read_documents(spark, folder)
    docs = docs.withColumn(
        "n_bytes", coalesce(octet_length("text"), lit(0)).cast("long")
    )
    counts = token_counts.count_tokens(
        docs, tokenizer_path(TOKENIZER_FILE, tokenizer_folder)
    )
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    vocabulary = bpe.Vocabulary.from_rank_file(
        tokenizer_path(RANK_FILE, tokenizer_folder)
    )
    return bpe.round_trip(_read_documents(spark, folder), vocabulary).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    extracted = html_text.extract_text(read_input(spark, folder, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, maximum similarity and leaked benchmark ids."""
    benchmark = read_input(spark, folder, "benchmark")
    return decontamination.find_leaks(_read_documents(spark, folder), benchmark).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        coalesce(array_max("leaks.similarity"), lit(0.0)).alias("similarity"),
        col("leaks.item_id").alias("item_ids"),
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "documents").select("doc_id", "text")


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds


def _summarize_deduplication(deduplicated: DataFrame) -> DataFrame:
    normalized_text = regexp_replace(
        coalesce("text", lit("")), r"[ \t-\r]{2,}|[\t-\r]", " "
    )
    digest = sha2(trim(normalized_text), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)
