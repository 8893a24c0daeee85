-- uses: orphan_payments, unpaid_orders
SELECT stated_order_id, order_id, amount, payment_count, first_paid_ts, last_paid_ts,
       count(*) OVER (PARTITION BY stated_order_id) > 1 OR count(*) OVER (PARTITION BY order_id) > 1
           AS ambiguous
FROM (
    SELECT order_id AS stated_order_id, sum(amount) AS received, count(*) AS payment_count,
           min(paid_ts) AS first_paid_ts, max(paid_ts) AS last_paid_ts
    FROM orphan_payments
    WHERE order_id <> ''
    GROUP BY order_id
    HAVING count(*) > 1
)
JOIN unpaid_orders
  ON received = amount AND first_paid_ts >= order_ts AND last_paid_ts <= order_ts + INTERVAL 1 HOUR
