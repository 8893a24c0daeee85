-- uses: stream_revenue_mart, paid_orders
SELECT day AS metric_date, metric_name,
       coalesce(a, 0)::DECIMAL(28, 2) AS system_a_value,
       coalesce(b, 0)::DECIMAL(28, 2) AS system_b_value,
       (system_a_value - system_b_value)::DECIMAL(28, 2) AS delta,
       CASE WHEN metric_name = 'paid_count_daily' THEN NULL
            WHEN system_b_value = 0 THEN 0 ELSE delta::DOUBLE / system_b_value END AS delta_pct,
       delta = 0 OR (metric_name = 'paid_amount_daily' AND system_b_value = 0) AS passed
FROM (
    SELECT day, unnest(['paid_amount_daily', 'paid_count_daily']) AS metric_name,
           unnest([paid_amount, paid_count]) AS a, unnest([order_amount, order_count]) AS b
    FROM stream_revenue_mart
    FULL JOIN (SELECT day, sum(amount) AS order_amount, count(*) AS order_count
               FROM paid_orders GROUP BY day) USING (day)
)
