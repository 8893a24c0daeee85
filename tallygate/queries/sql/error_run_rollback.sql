-- uses: run_output_sizes, revenue_mart
SELECT run_no, if(run_no <= last_good, status, 'ERROR') AS status, run_no = last_good AS is_current,
       if(run_no <= last_good, test_rows, 0) AS test_rows,
       if(run_no <= last_good, mismatch_rows, 0) AS mismatch_rows,
       if(run_no <= last_good, metric_rows, 0) AS metric_rows, mart_days,
       (SELECT coalesce(sum(paid_amount), 0)::DECIMAL(28, 2) FROM revenue_mart) AS mart_amount
FROM (SELECT *, unnest([1, 2]) AS run_no, if(quarantined_count = 0, 2, 1) AS last_good
      FROM run_output_sizes)
