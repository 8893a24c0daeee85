WITH writes AS (
    SELECT *, 0 AS stage FROM recon_exceptions
    UNION ALL BY NAME
    SELECT * REPLACE (coalesce(expires_at, requested_ts + INTERVAL 168 HOUR) AS expires_at),
           requested_ts AS created_ts, 1 AS stage
    FROM exception_requests
    WHERE mismatch_type || mismatch_key || ticket_id || reason IS NOT NULL
)
SELECT mismatch_type, mismatch_key, expires_at::TIMESTAMP AS expires_at, ticket_id, reason,
       (first(created_ts) OVER in_turn)::TIMESTAMP AS created_ts
FROM writes
WINDOW in_turn AS (PARTITION BY mismatch_type, mismatch_key
                   ORDER BY stage, requested_ts, request_id)
QUALIFY lead(stage) OVER in_turn IS NULL
