SELECT payment_id, order_id, p.customer_id, o.customer_id AS order_customer_id, p.amount,
       CASE WHEN p.customer_id <> o.customer_id THEN 'other_payer'
            WHEN o.status <> 'PAID' THEN 'order_not_due'
            WHEN paid_ts < order_ts THEN 'before_order' END AS reason
FROM account_payments p JOIN account_orders o USING (order_id)
WHERE p.status = 'PAID' AND reason IS NOT NULL
