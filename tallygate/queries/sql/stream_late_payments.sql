-- uses: raw_records
SELECT day, sum(if(is_late, 0, value))::DECIMAL(28, 2) AS on_time_amount,
       count(*) FILTER (NOT is_late) AS on_time_count,
       sum(if(is_late, value, 0))::DECIMAL(28, 2) AS late_amount,
       count(*) FILTER (is_late) AS late_count
FROM (
    SELECT event_ts::DATE AS day, value, min(loaded_ts) >= day + INTERVAL 72 HOUR AS is_late
    FROM raw_records
    WHERE feed = 'payments' AND record_id <> '' AND NOT lacks_required AND value IS NOT NULL
      AND upper(status) = 'PAID'
    GROUP BY record_id, ref_id, event_ts, value
)
GROUP BY day
