"""Updates to the audit table (one row per run) and dataset reports derived from it."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    max_by,
    min_by,
    struct,
    when,
)

from tallygate.operators.joins import skew_join
from tallygate.operators.ordered import previous_value, running_count, scan, top_rows
from tallygate.operators.reshape import CounterSpec, aggregate_counters
from tallygate.rules import ERROR, EXIT_CODES, FAIL, RUNNING, SUCCESS

RUN_ORDER = ["started_ts", "run_id"]
STUCK_AFTER = timedelta(hours=24)

# Columns written when a run starts and when it finishes.
START_COLUMNS = ("data_dir", "git_sha", "started_ts")
FINISH_COLUMNS = (
    "finished_ts",
    "status",
    "tests_ok",
    "recon_ok",
    "mismatch_count",
    "failing_metric_count",
    "error_message",
    "suppressed_mismatch_count",
)


def with_run_metadata(
    df: DataFrame, run_id: Column | str, run_ts: datetime
) -> DataFrame:
    """Add the `run_id` and `run_ts` of the run that produced the rows."""
    return df.withColumns({"run_id": lit(run_id), "run_ts": lit(run_ts)})


def exit_code() -> Column:
    """Map a finished run's `status` to its exit code. Higher codes are more severe."""
    codes = map_from_arrays(lit(list(EXIT_CODES)), lit(list(EXIT_CODES.values())))
    return codes[col("status")]


def completed_runs(runs: DataFrame) -> DataFrame:
    """Return runs that ended in SUCCESS or FAIL. Only their output counts as published."""
    return runs.filter(col("status").isin(SUCCESS, FAIL))


def current_runs(runs: DataFrame) -> DataFrame:
    """Return the `run_id` of the latest completed run for each `data_dir`."""
    latest_run_id = F.max(struct(*RUN_ORDER))["run_id"]
    return completed_runs(runs).groupBy("data_dir").agg(latest_run_id.alias("run_id"))


def build_run_upserts(runs: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the audit rows to upsert from start and finish messages.

    The earliest start creates a run unless it already exists, and the latest finish completes it.
    Finish messages for runs that never started are dropped.
    """
    is_start = col("status") == RUNNING
    sort_key = struct("update_ts", "update_id")
    messages = (
        updates.withColumns(
            {"started_ts": col("update_ts"), "finished_ts": col("update_ts")}
        )
        .groupBy("run_id")
        .agg(
            min_by(struct(*START_COLUMNS), when(is_start, sort_key)).alias("start"),
            max_by(struct(*FINISH_COLUMNS), when(~is_start, sort_key)).alias("finish"),
        )
    )
    existing_runs = runs.select("run_id", struct(*START_COLUMNS).alias("known"))
    return (
        messages.join(existing_runs, "run_id", "left")
        .withColumn("start", coalesce("known", "start"))
        .filter(isnotnull("start") & (isnull("known") | isnotnull("finish")))
        .select("run_id", "start.*", "finish.*")
        .fillna({"status": RUNNING})
    )


def recompute_run_counters(
    runs: DataFrame, mismatches: DataFrame, metrics: DataFrame, tests: DataFrame
) -> DataFrame:
    """Recompute each run's counters from the stored results, ignoring those in its audit row."""
    is_suppressed = col("suppressed").eqNullSafe(True)
    counter_specs = [
        CounterSpec(
            mismatches, active_count=~is_suppressed, suppressed_count=is_suppressed
        ),
        CounterSpec(metrics, failing_metric_count=~col("passed")),
        CounterSpec(tests, failed_test_count=~col("passed")),
    ]
    counts = aggregate_counters(counter_specs, ["run_id"])
    return (
        runs.select("run_id", "data_dir", "status")
        .join(counts, "run_id", "left")
        .fillna(0)
    )


def get_latest_runs(runs: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most recently started runs, finished or not, with their statuses and counters."""
    run_summaries = runs.select(
        "run_id",
        "data_dir",
        "status",
        "tests_ok",
        "recon_ok",
        "mismatch_count",
        "suppressed_mismatch_count",
        "failing_metric_count",
        "started_ts",
        "finished_ts",
    )
    return top_rows(run_summaries, [desc("started_ts"), "run_id"], limit)


def _longest_fail_streaks(completed: DataFrame) -> DataFrame:
    """Find each dataset's longest failure streak, grouping failures by running success count."""
    success_count = running_count(col("status") == SUCCESS)
    return (
        scan(completed, ["data_dir"], RUN_ORDER, successes=success_count)
        .filter(col("status") == FAIL)
        .groupBy("data_dir", "successes")
        .count()
        .groupBy("data_dir")
        .agg(F.max("count").alias("longest_fail_streak"))
    )


def _most_failed_tests(completed: DataFrame, tests: DataFrame) -> DataFrame:
    most_failed = min_by("test_name", struct(-col("count"), "test_name"))
    return (
        skew_join(tests.filter(~col("passed")), completed, ["run_id"])
        .groupBy("data_dir", "test_name")
        .count()
        .groupBy("data_dir")
        .agg(most_failed.alias("most_failed_test"))
    )


def dataset_health(runs: DataFrame, tests: DataFrame, as_of: datetime) -> DataFrame:
    """Report status counts, stuck runs, longest failure streak and most failed test per dataset."""
    status = col("status")
    is_stuck = (status == RUNNING) & (col("started_ts") < as_of - STUCK_AFTER)
    run_stats = runs.groupBy("data_dir").agg(
        count("*").alias("run_count"),
        count_if(status == SUCCESS).alias("success_count"),
        count_if(status == FAIL).alias("fail_count"),
        count_if(status == ERROR).alias("error_count"),
        count_if(is_stuck).alias("stuck_count"),
        F.max(when(status == SUCCESS, col("started_ts"))).alias("last_success_ts"),
    )
    completed = completed_runs(runs).select("data_dir", "status", *RUN_ORDER)
    return (
        run_stats.join(_longest_fail_streaks(completed), "data_dir", "left")
        .join(_most_failed_tests(completed, tests), "data_dir", "left")
        .fillna({"longest_fail_streak": 0})
    )


def code_version_verdicts(runs: DataFrame) -> DataFrame:
    """Count run statuses per `git_sha`, and status changes when datasets switch to that version.

    A dataset switches version when its previous finished run has a different `git_sha`.
    `worse_count` counts switches that raise severity (SUCCESS < FAIL < ERROR), and `better_count`
    those that lower it. Unfinished runs and runs without a `git_sha` are ignored.
    """
    status = col("status")
    finished = runs.filter(status.isin(*EXIT_CODES) & isnotnull("git_sha")).select(
        "data_dir", *RUN_ORDER, "git_sha", "status", exit_code().alias("severity")
    )
    version_changed = col("git_sha") != col("last.git_sha")
    severity_delta = col("severity") - col("last.severity")
    return (
        scan(
            finished,
            ["data_dir"],
            RUN_ORDER,
            last=previous_value(struct("git_sha", "severity")),
        )
        .groupBy("git_sha")
        .agg(
            F.min("started_ts").alias("first_run_ts"),
            count_if(status == SUCCESS).alias("success_count"),
            count_if(status == FAIL).alias("fail_count"),
            count_if(status == ERROR).alias("error_count"),
            count_if(version_changed).alias("move_count"),
            count_if(version_changed & (severity_delta > 0)).alias("worse_count"),
            count_if(version_changed & (severity_delta < 0)).alias("better_count"),
        )
    )
