-- uses: paid_orders, paid_payments, clean_orders
WITH entries AS (
    SELECT customer_id, order_ts AS ts, amount AS ordered, 0 AS received FROM paid_orders
    UNION ALL
    SELECT customer_id, paid_ts, 0, p.amount FROM paid_payments p JOIN clean_orders USING (order_id)
)
SELECT customer_id, sum(ordered)::DECIMAL(28, 2) AS ordered_amount,
       sum(received)::DECIMAL(28, 2) AS paid_amount,
       sum(ordered - received)::DECIMAL(28, 2) AS balance,
       max(owed)::DECIMAL(28, 2) AS peak_balance, first(ts ORDER BY owed DESC, ts) AS peak_ts
FROM (SELECT *, sum(ordered - received) OVER (PARTITION BY customer_id ORDER BY ts) AS owed
      FROM entries)
GROUP BY customer_id
