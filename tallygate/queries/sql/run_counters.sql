SELECT run_id, data_dir, status,
       (SELECT count(*) FROM past_mismatches WHERE run_id = r.run_id AND suppressed IS NOT TRUE)
           AS active_count,
       (SELECT count(*) FROM past_mismatches WHERE run_id = r.run_id AND suppressed)
           AS suppressed_count,
       (SELECT count(*) FROM past_metrics WHERE run_id = r.run_id AND NOT passed)
           AS failing_metric_count,
       (SELECT count(*) FROM past_tests WHERE run_id = r.run_id AND NOT passed) AS failed_test_count
FROM run_audit r
