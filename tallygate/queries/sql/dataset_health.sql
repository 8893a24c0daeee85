-- uses: completed_runs
WITH streaks AS (
    SELECT data_dir, count(*) AS failures
    FROM (SELECT data_dir,
                 run_no - row_number() OVER (PARTITION BY data_dir ORDER BY run_no) AS streak
          FROM completed_runs WHERE status = 'FAIL')
    GROUP BY data_dir, streak
), failed_tests AS (
    SELECT data_dir, test_name, count(*) AS failures
    FROM past_tests JOIN completed_runs USING (run_id)
    WHERE NOT passed
    GROUP BY ALL
)
SELECT data_dir, count(*) AS run_count, count(*) FILTER (status = 'SUCCESS') AS success_count,
       count(*) FILTER (status = 'FAIL') AS fail_count,
       count(*) FILTER (status = 'ERROR') AS error_count,
       count(*) FILTER (status = 'RUNNING' AND started_ts < TIMESTAMPTZ '2025-01-14 00:00:00+00')
           AS stuck_count,
       max(started_ts::TIMESTAMP) FILTER (status = 'SUCCESS') AS last_success_ts,
       coalesce((SELECT max(failures) FROM streaks WHERE data_dir = r.data_dir), 0)
           AS longest_fail_streak,
       (SELECT first(test_name ORDER BY failures DESC, test_name)
        FROM failed_tests WHERE data_dir = r.data_dir) AS most_failed_test
FROM run_audit r
GROUP BY data_dir
