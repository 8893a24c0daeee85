-- uses: paid_payments, paid_orders
WITH entries AS (
    SELECT paid_ts AS ts, amount, true AS is_payment FROM paid_payments
    UNION ALL
    SELECT order_ts, amount, false FROM paid_orders
)
SELECT time_zone, timezone(time_zone, timezone('UTC', ts))::DATE AS day,
       sum(if(is_payment, amount, 0))::DECIMAL(28, 2) AS payment_amount,
       count(*) FILTER (is_payment) AS payment_count,
       sum(if(is_payment, 0, amount))::DECIMAL(28, 2) AS order_amount,
       count(*) FILTER (NOT is_payment) AS order_count,
       payment_count = order_count AND order_amount IN (0, payment_amount) AS passed
FROM (SELECT *, unnest(['America/New_York', 'Asia/Kolkata']) AS time_zone FROM entries)
GROUP BY time_zone, day
