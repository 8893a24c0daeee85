-- uses: clean_payments
SELECT grain, period, sum(if(status = 'PAID', amount, 0))::DECIMAL(28, 2) AS gross_amount,
       count(*) FILTER (status = 'PAID') AS paid_count,
       sum(if(status = 'REFUND', amount, 0))::DECIMAL(28, 2) AS refund_amount,
       count(*) FILTER (status = 'REFUND') AS refund_count,
       sum(amount)::DECIMAL(28, 2) AS net_amount,
       count(DISTINCT order_id) FILTER (status = 'PAID' AND order_id <> '') AS paid_orders
FROM (
    SELECT *, unnest(['day', 'month', 'total']) AS grain,
           unnest([strftime(paid_ts, '%Y-%m-%d'), strftime(paid_ts, '%Y-%m'), 'all']) AS period
    FROM clean_payments
    WHERE status IN ('PAID', 'REFUND')
)
GROUP BY grain, period
