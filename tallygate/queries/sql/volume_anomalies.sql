-- uses: raw_records
WITH dated AS (
    SELECT feed, event_ts::DATE AS day, event_ts FROM raw_records
), calendar AS (
    SELECT feed, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM dated GROUP BY feed
), counts AS (
    SELECT feed, day, count(event_ts) AS row_count
    FROM calendar LEFT JOIN dated USING (feed, day) GROUP BY ALL
), compared AS (
    SELECT *, if(count(*) OVER earlier = 28, median(row_count) OVER earlier, NULL) AS baseline
    FROM counts
    WINDOW earlier AS (PARTITION BY feed ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT *, CASE WHEN row_count < baseline / 2 THEN 'low'
               WHEN row_count > baseline * 2 THEN 'high' ELSE 'none' END AS anomaly
FROM compared
