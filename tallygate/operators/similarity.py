"""An exact similarity join on strings with an edit distance of at most one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    length,
    levenshtein,
    lit,
    sequence,
    substr,
    xxhash64,
)

from tallygate.session import get_shuffle_partitions


def _deletion_variants(df: DataFrame, column: str) -> DataFrame:
    """Hash each distinct string unchanged (position 0) and with each single character deleted.

    Spark can't estimate the exploded row count, so repartition explicitly and hint a sort-merge
    join to prevent a broadcast.
    """
    text = col(column)
    delete_pos = col(f"_{column}_cut")
    variant = concat(F.left(text, delete_pos - 1), substr(text, delete_pos + 1))
    return (
        df.select(column)
        .distinct()
        .repartition(get_shuffle_partitions(df.sparkSession), column)
        .withColumn(f"_{column}_cut", explode(sequence(lit(0), length(text))))
        .withColumn("_variant", xxhash64(variant))
        .hint("merge")
    )


def find_pairs_within_one_edit(
    left: DataFrame, left_column: str, right: DataFrame, right_column: str
) -> DataFrame:
    """Return distinct value pairs with `edit_distance` 0 or 1. The column names must differ.

    Two strings are within one edit if and only if they are equal, or become equal after deleting
    one character from either or the same position from both. Joining on these deletion variants
    finds every pair, and the common prefixes that most ids share produce no extra candidates.
    """
    left_pos = col(f"_{left_column}_cut")
    right_pos = col(f"_{right_column}_cut")
    distance = levenshtein(left_column, right_column, 1)
    return (
        _deletion_variants(left, left_column)
        .join(_deletion_variants(right, right_column), "_variant")
        .filter((left_pos == right_pos) | (left_pos == 0) | (right_pos == 0))
        .select(left_column, right_column, distance.alias("edit_distance"))
        .filter(col("edit_distance") >= 0)
        .distinct()
    )
