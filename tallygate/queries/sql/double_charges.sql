-- uses: paid_payments
SELECT payment_id, order_id, paid_ts, amount, lag(payment_id) OVER alike AS previous_payment_id,
       (epoch_us(paid_ts) - epoch_us(lag(paid_ts) OVER alike)) // 1000000 AS gap_seconds
FROM paid_payments
WHERE order_id <> ''
WINDOW alike AS (PARTITION BY order_id, amount ORDER BY paid_ts, payment_id)
QUALIFY paid_ts <= lag(paid_ts) OVER alike + INTERVAL 600 SECOND
