-- uses: clean_payments
SELECT payment_id, order_id, paid_ts, amount,
       (sum(if(status = 'PAID', amount, 0)) OVER so_far)::DECIMAL(28, 2) AS paid_so_far,
       (sum(if(status = 'REFUND', amount, 0)) OVER so_far)::DECIMAL(28, 2) AS refunded_so_far,
       (sum(amount) OVER so_far)::DECIMAL(28, 2) AS balance
FROM clean_payments
WHERE status IN ('PAID', 'REFUND') AND order_id <> ''
WINDOW so_far AS (PARTITION BY order_id ORDER BY paid_ts)
QUALIFY status = 'REFUND' AND balance < 0
