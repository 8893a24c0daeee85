-- uses: orphan_payments, live_exceptions, upsert_exceptions, quarantine_run
WITH tickets AS (
    SELECT 1 AS run_no, * FROM live_exceptions
    UNION ALL
    SELECT 2, mismatch_key, ticket_id, expires_at
    FROM upsert_exceptions
    WHERE mismatch_type = 'payment_order_missing' AND expires_at > TIMESTAMP '2025-01-15'
)
SELECT run_no, mismatch_key, ticket_id IS NOT NULL AS suppressed,
       ticket_id AS exception_ticket_id, expires_at AS exception_expires_at,
       if(bool_and(ticket_id IS NOT NULL) OVER (PARTITION BY run_no)
          AND (SELECT tests_ok AND failing_metric_count + quarantined_count = 0
               FROM quarantine_run), 'SUCCESS', 'FAIL') AS run_status
FROM (SELECT payment_id AS mismatch_key, unnest([1, 2]) AS run_no FROM orphan_payments)
LEFT JOIN tickets USING (run_no, mismatch_key)
