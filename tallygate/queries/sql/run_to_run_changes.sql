-- uses: completed_runs
SELECT run_id, data_dir, previous_run_id, own - persisting_count AS new_count, persisting_count,
       inherited - persisting_count AS resolved_count, lapsed_count
FROM (SELECT *, lag(run_id) OVER (PARTITION BY data_dir ORDER BY run_no) AS previous_run_id
      FROM completed_runs) r,
LATERAL (SELECT count(*) AS own FROM past_mismatches m WHERE m.run_id = r.run_id),
LATERAL (SELECT count(*) AS inherited FROM past_mismatches m WHERE m.run_id = r.previous_run_id),
LATERAL (
    SELECT count(*) AS persisting_count,
           count(*) FILTER (earlier.suppressed AND later.suppressed IS NOT TRUE) AS lapsed_count
    FROM past_mismatches later JOIN past_mismatches earlier USING (mismatch_type, mismatch_key)
    WHERE later.run_id = r.run_id AND earlier.run_id = r.previous_run_id
)
