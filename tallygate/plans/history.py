"""Queries over stored run results and the changes between runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from tallygate.functions.money import TOTAL
from tallygate.operators.joins import skew_join
from tallygate.operators.ordered import (
    next_value,
    number_rows,
    previous_value,
    scan,
    top_rows,
)
from tallygate.operators.reshape import union_with_label
from tallygate.plans.audit import RUN_ORDER, completed_runs, current_runs
from tallygate.plans.reconcile import MISMATCH_KEY

# Defaults for rows written before these columns were added to the schema.
MISMATCH_DEFAULTS = {"suppressed": False}


def recent_mismatches(mismatches: DataFrame, limit: int = 50) -> DataFrame:
    """Return the latest mismatches across all runs, including suppressed ones."""
    sort_cols = [desc("run_ts"), "run_id", *MISMATCH_KEY]
    return top_rows(mismatches.fillna(MISMATCH_DEFAULTS), sort_cols, limit)


def metric_history(metrics: DataFrame) -> DataFrame:
    """Return all daily metrics with row numbers ordered by date, metric and run."""
    return number_rows(metrics, ["metric_date", "metric_name", "run_ts", "run_id"])


def check_history(check_results: DataFrame) -> DataFrame:
    """Return all check results with row numbers ordered newest first."""
    return number_rows(check_results, [desc("run_ts"), "run_id", "test_name"])


def current_mismatches(runs: DataFrame, mismatches: DataFrame) -> DataFrame:
    """Return the unsuppressed mismatches from each dataset's latest completed run."""
    active_mismatches = mismatches.fillna(MISMATCH_DEFAULTS).filter(~col("suppressed"))
    return skew_join(active_mismatches, current_runs(runs), ["run_id"]).select(
        "data_dir", "run_id", *MISMATCH_KEY, "details", "run_ts"
    )


def _run_sequence(runs: DataFrame) -> DataFrame:
    """Link each completed run to its dataset's previous and next runs. `run` sorts by time."""
    run = struct(*RUN_ORDER)
    return scan(
        completed_runs(runs).select("data_dir", *RUN_ORDER),
        ["data_dir"],
        RUN_ORDER,
        previous_run_id=previous_value("run_id"),
        next_run=next_value(run),
    ).withColumn("run", run)


def _transitions(run_sequence: DataFrame, mismatches: DataFrame) -> DataFrame:
    """Return one row per completed `run` and mismatch present in that run or the previous one.

    `now` and `before` are the `suppressed` flags in the two runs, null where the mismatch is
    absent. Each occurrence is emitted for its run and the next, so a group has at most two rows.
    """

    def tag_run(run_col: str, is_own_run: bool) -> Column:
        return struct(col(run_col).alias("run"), lit(is_own_run).alias("is_own"))

    occurrences = inline(array(tag_run("run", True), tag_run("next_run", False)))
    return (
        skew_join(mismatches.fillna(MISMATCH_DEFAULTS), run_sequence, ["run_id"])
        .select("data_dir", *MISMATCH_KEY, "suppressed", occurrences)
        .filter(isnotnull("run"))
        .groupBy("data_dir", *MISMATCH_KEY, "run")
        .agg(
            F.max(when(col("is_own"), col("suppressed"))).alias("now"),
            F.max(when(~col("is_own"), col("suppressed"))).alias("before"),
        )
    )


def mismatch_lifecycle(runs: DataFrame, mismatches: DataFrame) -> DataFrame:
    """Summarize occurrences, reopen count and resolution time per dataset and mismatch."""
    is_seen = isnotnull("now")
    seen_ts = when(is_seen, col("run.started_ts"))
    resolved_ts = when(~is_seen, col("run.started_ts"))
    return (
        _transitions(_run_sequence(runs), mismatches)
        .groupBy("mismatch_key", "mismatch_type", "data_dir")
        .agg(
            struct(
                F.min(seen_ts).alias("first_seen_ts"),
                F.max(seen_ts).alias("last_seen_ts"),
                count_if(is_seen).alias("runs_seen"),
                count_if("now").alias("runs_suppressed"),
                (count_if(is_seen & isnull("before")) - 1).alias("reopen_count"),
                max_by(resolved_ts, "run").alias("resolved_ts"),
            ).alias("life")
        )
        .select("data_dir", *MISMATCH_KEY, "life.*")
    )


def run_to_run_changes(runs: DataFrame, mismatches: DataFrame) -> DataFrame:
    """Count new, persisting, resolved and newly unsuppressed mismatches per completed run."""
    run_sequence = _run_sequence(runs)
    change_counts = (
        _transitions(run_sequence, mismatches)
        .groupBy("run.run_id")
        .agg(
            count_if(isnull("before")).alias("new_count"),
            count_if(isnotnull("before") & isnotnull("now")).alias("persisting_count"),
            count_if(isnull("now")).alias("resolved_count"),
            count_if(col("before") & ~col("now")).alias("lapsed_count"),
        )
    )
    all_runs = run_sequence.select("run_id", "data_dir", "previous_run_id")
    return all_runs.join(change_counts, "run_id", "left").fillna(0)


def metric_restatements(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Find daily metrics that differ from the values last reported for the same dataset and day."""
    key_cols = ["metric_date", "metric_name", "data_dir"]
    value_cols = ["system_a_value", "system_b_value", "passed"]
    run_metrics = skew_join(
        metrics, completed_runs(runs).select("data_dir", *RUN_ORDER), ["run_id"]
    ).select(*key_cols, *RUN_ORDER, *value_cols)

    def diff_from_previous(value_col: str) -> Column:
        return (col(value_col) - col(f"last.{value_col}")).cast(TOTAL)

    effect = (
        when(col("passed") == col("last.passed"), "same")
        .when(col("passed"), "healed")
        .otherwise("broke")
    )
    return (
        scan(
            run_metrics,
            key_cols,
            RUN_ORDER,
            last=previous_value(struct("run_id", *value_cols)),
        )
        .select(
            "run_id",
            *key_cols,
            col("last.run_id").alias("previous_run_id"),
            diff_from_previous("system_a_value").alias("a_change"),
            diff_from_previous("system_b_value").alias("b_change"),
            effect.alias("effect"),
        )
        .filter((col("a_change") != 0) | (col("b_change") != 0))
    )


def run_report(
    runs: DataFrame, check_results: DataFrame, mismatches: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Union all stored results for the given runs, passing or failing, into a common schema.

    `kind` is 'test', 'mismatch' or 'metric'. `subject` holds the key for a mismatch and the date
    for a metric. A mismatch counts as passed if it was suppressed.
    """
    results_by_kind = {
        "test": check_results.withColumns(
            {"name": col("test_name"), "subject": lit("")}
        ),
        "mismatch": mismatches.fillna(MISMATCH_DEFAULTS).withColumnsRenamed(
            {"mismatch_type": "name", "mismatch_key": "subject", "suppressed": "passed"}
        ),
        "metric": metrics.withColumns(
            {"name": col("metric_name"), "subject": col("metric_date").cast("string")}
        ),
    }
    return skew_join(
        union_with_label("kind", results_by_kind),
        runs.select("run_id", "data_dir"),
        ["run_id"],
    ).select(
        "run_id",
        "data_dir",
        "kind",
        "name",
        "subject",
        "passed",
        "details",
        "system_a_value",
        "system_b_value",
        "delta",
        "delta_pct",
        "exception_ticket_id",
        "exception_expires_at",
        "run_ts",
    )
