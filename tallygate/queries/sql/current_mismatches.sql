-- uses: completed_runs
SELECT data_dir, run_id, mismatch_type, mismatch_key, details, run_ts::TIMESTAMP AS run_ts
FROM (SELECT data_dir, arg_max(run_id, run_no) AS run_id FROM completed_runs GROUP BY data_dir)
JOIN past_mismatches USING (run_id)
WHERE suppressed IS NOT TRUE
