-- uses: raw_records
SELECT feed, record_id, count(*) AS row_count,
       count(DISTINCT (ref_id, event_ts, status, amount)) AS version_count,
       min(loaded_ts) AS first_loaded_ts, max(loaded_ts) AS last_loaded_ts
FROM raw_records
WHERE record_id <> ''
GROUP BY feed, record_id
HAVING count(*) > 1
