-- uses: exception_review
SELECT ticket_id, count(*) AS entry_count,
       count(covered_amount) FILTER (state <> 'expired') AS suppressed_count,
       coalesce(sum(covered_amount) FILTER (state <> 'expired'), 0)::DECIMAL(28, 2)
           AS suppressed_amount,
       count(covered_amount) FILTER (state = 'expired') AS lapsed_count,
       coalesce(sum(covered_amount) FILTER (state = 'expired'), 0)::DECIMAL(28, 2) AS lapsed_amount,
       min(expires_at) FILTER (covers_mismatch AND state <> 'expired') AS next_lapse_ts,
       count(covered_amount) = 0 AS can_close
FROM exception_review
GROUP BY ticket_id
