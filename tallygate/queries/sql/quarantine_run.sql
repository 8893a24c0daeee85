-- uses: check_suite, row_mismatches, recon_summary, quarantined_rows
SELECT if(tests_ok AND mismatch_count + failing_metric_count + quarantined_count = 0,
          'SUCCESS', 'FAIL') AS status,
       tests_ok, mismatch_count + failing_metric_count = 0 AS recon_ok, * EXCLUDE (tests_ok)
FROM (
    SELECT (SELECT bool_and(passed) FROM check_suite) AS tests_ok,
           (SELECT count(*) FROM row_mismatches WHERE NOT suppressed) AS mismatch_count,
           (SELECT count(*) FROM row_mismatches WHERE suppressed) AS suppressed_mismatch_count,
           (SELECT count(*) FROM recon_summary WHERE NOT passed) AS failing_metric_count,
           (SELECT count(*) FROM clean_orders) AS clean_order_count,
           (SELECT count(*) FROM clean_payments) AS clean_payment_count,
           (SELECT count(*) FROM quarantined_rows) AS quarantined_count
)
