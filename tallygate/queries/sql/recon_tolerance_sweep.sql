-- uses: day_totals
SELECT day AS metric_date, tolerance_bp, delta,
       abs(delta) * 10000 <= abs(b_amount) * tolerance_bp OR b_amount = 0 AS passed,
       abs(delta) * 10000 <= abs(b_amount) * tolerance_bp AS passed_strict
FROM (SELECT *, unnest([0, 10, 100, 500]) AS tolerance_bp FROM day_totals)
