-- uses: paid_payments, paid_orders
SELECT day, order_id, coalesce(received, 0) AS a_amount, coalesce(payments, 0) AS a_count,
       coalesce(amount, 0) AS b_amount, (amount IS NOT NULL)::INT AS b_count
FROM (SELECT day, order_id, sum(amount) AS received, count(*) AS payments
      FROM paid_payments GROUP BY ALL)
FULL JOIN paid_orders USING (day, order_id)
