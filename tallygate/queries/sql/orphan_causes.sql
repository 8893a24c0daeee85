-- uses: orphan_payments, quarantined_rows
SELECT payment_id, order_id, paid_ts, p.amount,
       CASE WHEN reason IS NOT NULL THEN 'order_quarantined'
            WHEN trim(order_id, ' ') = '' THEN 'blank_reference'
            WHEN namesake IS NOT NULL THEN 'misspelt_reference'
            ELSE 'order_not_delivered'
       END AS cause,
       reason AS order_fault, if(cause = 'misspelt_reference', namesake, NULL) AS likely_order_id
FROM (
    SELECT *, (SELECT min(o.order_id) FROM orders_raw o
               WHERE upper(trim(o.order_id, ' ')) = upper(trim(orphan.order_id, ' '))) AS namesake
    FROM orphan_payments orphan
) p
LEFT JOIN quarantined_rows ON feed = 'orders' AND record_id = order_id
