-- uses: completed_runs
WITH lives AS (
    SELECT data_dir, mismatch_type, mismatch_key, min(started_ts) AS first_seen_ts,
           max(started_ts) AS last_seen_ts, count(*) AS runs_seen,
           count(*) FILTER (suppressed) AS runs_suppressed,
           count(*) FILTER (run_no > last_run_no + 1) AS reopen_count, max(run_no) + 1 AS run_no
    FROM (
        SELECT *, lag(run_no) OVER (PARTITION BY data_dir, mismatch_type, mismatch_key
                                    ORDER BY run_no) AS last_run_no
        FROM past_mismatches JOIN completed_runs USING (run_id)
    )
    GROUP BY data_dir, mismatch_type, mismatch_key
)
SELECT lives.* EXCLUDE (run_no), started_ts AS resolved_ts
FROM lives LEFT JOIN completed_runs USING (data_dir, run_no)
