SELECT row_number() OVER (ORDER BY run_ts DESC, run_id, mismatch_type, mismatch_key)::INT
           AS position,
       run_id, mismatch_type, mismatch_key, details, run_ts::TIMESTAMP AS run_ts,
       suppressed IS TRUE AS suppressed, exception_ticket_id,
       exception_expires_at::TIMESTAMP AS exception_expires_at
FROM past_mismatches
QUALIFY position <= 50
