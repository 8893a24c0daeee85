-- uses: paid_payments, order_version_history
SELECT payment_id, p.order_id, paid_ts, p.amount, valid_from AS version_ts,
       v.status AS version_status, v.amount AS version_amount,
       CASE WHEN p.order_id NOT IN (SELECT order_id FROM order_version_history) THEN 'no_order'
            WHEN valid_from IS NULL THEN 'before_order'
            WHEN v.status IS DISTINCT FROM 'PAID' THEN 'status_differs'
            WHEN v.amount IS DISTINCT FROM p.amount THEN 'amount_differs'
            ELSE 'agrees'
       END AS outcome
FROM paid_payments p
ASOF LEFT JOIN order_version_history v ON p.order_id = v.order_id AND paid_ts >= valid_from
