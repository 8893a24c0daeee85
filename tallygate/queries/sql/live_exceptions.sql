SELECT mismatch_key, ticket_id, expires_at::TIMESTAMP AS expires_at
FROM recon_exceptions
WHERE mismatch_type = 'payment_order_missing' AND expires_at > TIMESTAMPTZ '2025-01-15 00:00:00+00'
