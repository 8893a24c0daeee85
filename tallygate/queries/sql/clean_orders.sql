-- uses: judged_records
SELECT record_id AS order_id, ref_id AS customer_id, event_ts AS order_ts,
       upper(status) AS status, value AS amount
FROM judged_records
WHERE feed = 'orders' AND reason IS NULL
