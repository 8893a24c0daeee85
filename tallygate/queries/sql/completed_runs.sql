SELECT run_id, data_dir, status, started_ts::TIMESTAMP AS started_ts,
       row_number() OVER (PARTITION BY data_dir ORDER BY started_ts, run_id) AS run_no
FROM run_audit
WHERE status IN ('SUCCESS', 'FAIL')
