-- uses: raw_records
SELECT record_id AS order_id, row_number() OVER versions AS version_no, event_ts AS valid_from,
       lead(event_ts) OVER versions AS valid_to, ref_id AS customer_id,
       upper(status) AS status, value AS amount
FROM (SELECT DISTINCT ON (record_id, event_ts) * FROM raw_records
      WHERE feed = 'orders' AND record_id <> '' AND event_ts IS NOT NULL
      ORDER BY record_id, event_ts, ref_id, status, amount)
WINDOW versions AS (PARTITION BY record_id ORDER BY event_ts)
