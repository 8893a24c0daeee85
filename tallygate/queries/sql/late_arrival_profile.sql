-- uses: raw_records
SELECT feed, day, count(*) AS row_count, count(*) FILTER (delay > 86400) AS late_rows,
       count(*) FILTER (delay < 0) AS early_rows, max(delay) AS max_delay_seconds,
       min(loaded_ts) FILTER (100 * loaded_so_far >= 99 * day_rows) AS complete_99_ts
FROM (
    SELECT feed, event_ts::DATE AS day, loaded_ts,
           floor((epoch_us(loaded_ts) - epoch_us(event_ts)) / 1e6)::BIGINT AS delay,
           count(*) OVER (same_day ORDER BY loaded_ts) AS loaded_so_far,
           count(*) OVER same_day AS day_rows
    FROM raw_records
    WHERE event_ts IS NOT NULL
    WINDOW same_day AS (PARTITION BY feed, event_ts::DATE)
)
GROUP BY feed, day
