-- uses: order_day_totals
SELECT day, sum(a_amount)::DECIMAL(28, 2) AS a_amount, sum(a_count)::BIGINT AS a_count,
       sum(b_amount)::DECIMAL(28, 2) AS b_amount, sum(b_count)::BIGINT AS b_count,
       sum(a_amount - b_amount)::DECIMAL(28, 2) AS delta
FROM order_day_totals
GROUP BY day
