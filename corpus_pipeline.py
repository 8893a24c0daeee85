"""Training corpus pipeline: filter, deduplicate, decontaminate and tokenize raw documents."""

from pyspark.sql import DataFrame, SparkSession

from tallygate.llm import stages

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("simhash_near_dedup", stages.drop_near_duplicates),
    ("substring_dedup", stages.cut_repeated_substrings),
    ("benchmark_decontamination", stages.drop_contaminated),
    ("bpe_encoding", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table; return one row of token ids per retained document."""
    return stages.run_stages(spark, sf_dir, STAGES)
