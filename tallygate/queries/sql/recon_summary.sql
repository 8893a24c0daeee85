-- uses: day_totals
SELECT day AS metric_date, 'paid_amount_daily' AS metric_name, a_amount AS system_a_value,
       b_amount AS system_b_value, delta,
       if(b_amount = 0, 0, delta::DOUBLE / b_amount) AS delta_pct,
       delta = 0 OR b_amount = 0 AS passed
FROM day_totals
UNION ALL
SELECT day, 'paid_count_daily', a_count, b_count, a_count - b_count, NULL, a_count = b_count
FROM day_totals
