-- uses: raw_records
SELECT DISTINCT record_id AS payment_id, ref_id AS order_id, event_ts AS paid_ts,
       upper(status) AS status, value AS amount
FROM raw_records
WHERE feed = 'payments' AND record_id <> '' AND NOT lacks_required AND value IS NOT NULL
