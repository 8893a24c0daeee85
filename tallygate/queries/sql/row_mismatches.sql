-- uses: orphan_payments, live_exceptions
SELECT 'payment_order_missing' AS mismatch_type, payment_id AS mismatch_key,
       concat('order_id=', orphan.order_id, ', amount=',
              CASE length(split_part(trim(coalesce(raw.amount, '')), '.', 2))
                  WHEN 0 THEN orphan.amount::DECIMAL(18, 0)::VARCHAR
                  WHEN 1 THEN orphan.amount::DECIMAL(18, 1)::VARCHAR
                  ELSE orphan.amount::VARCHAR
              END) AS details,
       ticket_id IS NOT NULL AS suppressed,
       ticket_id AS exception_ticket_id, expires_at AS exception_expires_at
FROM orphan_payments orphan
JOIN payments_raw raw USING (payment_id)
LEFT JOIN live_exceptions ON live_exceptions.mismatch_key = payment_id
