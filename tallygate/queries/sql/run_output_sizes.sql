-- uses: quarantine_run, revenue_mart
SELECT status, quarantined_count, clean_order_count AS order_rows,
       clean_payment_count AS payment_rows, (SELECT count(*) FROM check_suite) AS test_rows,
       mismatch_count + suppressed_mismatch_count AS mismatch_rows,
       (SELECT count(*) FROM recon_summary) AS metric_rows,
       (SELECT count(*) FROM revenue_mart) AS mart_days
FROM quarantine_run
