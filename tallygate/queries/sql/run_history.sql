SELECT row_number() OVER (ORDER BY started_ts DESC, run_id)::INT AS position,
       run_id, data_dir, status, COLUMNS('_ok$'),
       mismatch_count, suppressed_mismatch_count, failing_metric_count,
       started_ts::TIMESTAMP AS started_ts, finished_ts::TIMESTAMP AS finished_ts
FROM run_audit
QUALIFY position <= 10
