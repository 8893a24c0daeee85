-- uses: clean_orders, paid_payments
SELECT order_id, o.status AS order_status, o.amount AS order_amount,
       coalesce(sum(p.amount), 0)::DECIMAL(28, 2) AS paid_amount,
       count(payment_id) AS payment_count,
       (paid_amount - if(o.status = 'PAID', o.amount, 0))::DECIMAL(28, 2) AS difference,
       CASE WHEN o.status IS NULL THEN 'order_missing'
            WHEN o.status <> 'PAID' THEN 'order_not_paid'
            WHEN payment_count = 0 THEN 'unpaid'
            WHEN difference < 0 THEN 'underpaid'
            WHEN difference > 0 THEN 'overpaid'
            ELSE 'matched'
       END AS outcome
FROM clean_orders o FULL JOIN paid_payments p USING (order_id)
WHERE o.status = 'PAID' OR payment_id IS NOT NULL
GROUP BY order_id, o.status, o.amount
