-- uses: row_mismatches, day_totals
SELECT *, mismatch_count + failing_metric_count = 0 AS recon_ok
FROM (
    SELECT count(*) FILTER (NOT suppressed) AS mismatch_count,
           count(*) FILTER (suppressed) AS suppressed_mismatch_count,
           (SELECT count(*) FILTER (b_amount <> 0 AND abs(delta) * 100 > abs(b_amount))
                   + count(*) FILTER (a_count <> b_count)
            FROM day_totals) AS failing_metric_count
    FROM row_mismatches
)
