-- uses: judged_records
SELECT record_id AS payment_id, ref_id AS order_id, event_ts AS paid_ts,
       upper(status) AS status, value AS amount
FROM judged_records
WHERE feed = 'payments' AND reason IS NULL
