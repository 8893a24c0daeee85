-- uses: judged_records
SELECT feed, upper(status) AS status, count(*) AS row_count,
       sum(value)::DECIMAL(28, 2) AS total_amount,
       min(event_ts) AS first_ts, max(event_ts) AS last_ts, min(record_id) AS example_id
FROM judged_records
WHERE reason IS NULL AND bad_status
GROUP BY feed, upper(status)
