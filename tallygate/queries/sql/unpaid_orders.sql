-- uses: paid_orders, paid_payments, clean_payments
SELECT order_id, customer_id, order_ts, amount,
       (SELECT count(*) FROM clean_payments p WHERE p.order_id = o.order_id) AS other_payment_count,
       (DATE '2025-01-15' - day)::INT AS age_days
FROM paid_orders o ANTI JOIN paid_payments USING (order_id)
