-- uses: run_output_sizes
SELECT unnest(['orders_clean', 'payments_clean', 'fact_revenue_daily', 'test_results',
               'recon_row_mismatches', 'recon_summary', 'runs']) AS table_name,
       unnest([order_rows, payment_rows, mart_days, test_rows, mismatch_rows, metric_rows, 1])
           AS rows_after_first,
       unnest([order_rows, payment_rows, mart_days, 2 * test_rows, 2 * mismatch_rows,
               2 * metric_rows, 2]) AS rows_after_second
FROM run_output_sizes
