-- uses: run_output_sizes
SELECT 2 AS run_no, status, true AS finished, true AS is_current,
       * EXCLUDE (status, quarantined_count)
FROM run_output_sizes
UNION ALL
SELECT 1, 'RUNNING', false, false, 0, 0, 0, 0, 0, 0
