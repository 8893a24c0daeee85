"""Connected components of items that share groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, xxhash64

from tallygate.operators.joins import skew_join
from tallygate.scratch import materialize


def _with_representative_group(memberships: DataFrame, level: int) -> DataFrame:
    """Add each item's representative group as `lead` and flag multi-group items as `is_bridge`."""
    hash_priority = struct(xxhash64("group", lit(level)), "group")
    representatives = memberships.groupBy("item").agg(
        F.min(hash_priority)["group"].alias("lead"), (count("*") > 1).alias("is_bridge")
    )
    return materialize(skew_join(memberships, representatives, ["item"]))


def connected_components(memberships: DataFrame) -> DataFrame:
    """Return one (`item`, `component`) row per item from (`item`, `group`) memberships.

    Items are connected if they share a group, directly or transitively. Each component is
    identified by one of its groups.

    Uses graph contraction: each item is assigned a representative group by hash. This resolves
    single-group items in one step, regardless of group size. Groups linked by the remaining items
    become the items of the next, smaller level. Rehashing at each level shrinks even a long chain
    by a constant factor, so the number of levels is logarithmic.
    """
    levels = [
        _with_representative_group(
            materialize(memberships.select("item", "group").distinct()), 0
        )
    ]
    while not (bridges := levels[-1].filter("is_bridge")).isEmpty():
        contracted = bridges.select(
            col("group").alias("item"), col("lead").alias("group")
        )
        levels.append(_with_representative_group(contracted.distinct(), len(levels)))

    representatives_by_level = [
        df.filter(col("group") == col("lead")).select("item", "lead") for df in levels
    ]
    components = representatives_by_level.pop().withColumnRenamed("lead", "component")
    for representatives in reversed(representatives_by_level):
        parent_components = components.withColumnRenamed("item", "lead")
        components = skew_join(
            representatives, parent_components, ["lead"], "left"
        ).select("item", coalesce("component", "lead").alias("component"))
    return components
