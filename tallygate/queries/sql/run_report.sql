WITH named AS (
    SELECT run_id, data_dir
    FROM run_audit
    WHERE status = 'FAIL'
    QUALIFY row_number() OVER (PARTITION BY data_dir ORDER BY started_ts DESC, run_id DESC) = 1
),
results AS (
    SELECT 'test' AS kind, test_name AS name, '' AS subject, * FROM past_tests
    UNION ALL BY NAME
    SELECT 'mismatch' AS kind, mismatch_type AS name, mismatch_key AS subject,
           suppressed IS TRUE AS passed, *
    FROM past_mismatches
    UNION ALL BY NAME
    SELECT 'metric' AS kind, metric_name AS name, metric_date::VARCHAR AS subject, *
    FROM past_metrics
)
SELECT run_id, data_dir, kind, name, subject, passed, details, system_a_value, system_b_value,
       delta, delta_pct, exception_ticket_id,
       exception_expires_at::TIMESTAMP AS exception_expires_at, run_ts::TIMESTAMP AS run_ts
FROM results JOIN named USING (run_id)
