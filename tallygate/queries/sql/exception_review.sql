-- uses: orphan_payments
SELECT mismatch_type, mismatch_key, ticket_id, expires_at::TIMESTAMP AS expires_at,
       CASE WHEN e.expires_at <= TIMESTAMPTZ '2025-01-15 00:00:00+00' THEN 'expired'
            WHEN e.expires_at <= TIMESTAMPTZ '2025-01-22 00:00:00+00' THEN 'expiring'
            ELSE 'live'
       END AS state,
       payment_id IS NOT NULL AS covers_mismatch, amount AS covered_amount,
       (SELECT count(*) FROM past_mismatches m
        WHERE suppressed AND m.mismatch_type = e.mismatch_type AND m.mismatch_key = e.mismatch_key)
           AS past_suppressions
FROM recon_exceptions e
LEFT JOIN (SELECT *, 'payment_order_missing' AS type FROM orphan_payments)
       ON type = mismatch_type AND payment_id = mismatch_key
