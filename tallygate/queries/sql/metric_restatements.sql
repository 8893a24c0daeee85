-- uses: completed_runs
SELECT run_id, metric_date, metric_name, data_dir, lag(run_id) OVER reports AS previous_run_id,
       (system_a_value - lag(system_a_value) OVER reports)::DECIMAL(28, 2) AS a_change,
       (system_b_value - lag(system_b_value) OVER reports)::DECIMAL(28, 2) AS b_change,
       CASE WHEN passed > lag(passed) OVER reports THEN 'healed'
            WHEN passed < lag(passed) OVER reports THEN 'broke' ELSE 'same' END AS effect
FROM past_metrics JOIN completed_runs USING (run_id)
WINDOW reports AS (PARTITION BY data_dir, metric_date, metric_name ORDER BY run_no)
QUALIFY a_change <> 0 OR b_change <> 0
