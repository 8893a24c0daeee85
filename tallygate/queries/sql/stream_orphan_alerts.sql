-- uses: stream_payment_intake, clean_orders, live_exceptions
SELECT payment_id, order_id, paid_ts, amount, ticket_id IS NOT NULL AS suppressed,
       ticket_id AS exception_ticket_id
FROM stream_payment_intake
ANTI JOIN clean_orders USING (order_id)
LEFT JOIN live_exceptions ON mismatch_key = payment_id
WHERE status = 'PAID'
