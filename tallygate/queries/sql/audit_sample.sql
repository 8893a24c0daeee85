-- uses: paid_payments
SELECT *, ((running_amount * 100)::HUGEINT // 1000000
           - ((running_amount - amount) * 100)::HUGEINT // 1000000)::BIGINT AS hits
FROM (
    SELECT payment_id, order_id, paid_ts, amount,
           (sum(amount) OVER (ORDER BY paid_ts, payment_id))::DECIMAL(28, 2) AS running_amount
    FROM paid_payments
    WHERE amount > 0
)
WHERE hits > 0
