-- uses: raw_records
SELECT *,
       CASE WHEN feed = 'payments' AND count(*) OVER same_id > 1 THEN 'duplicate_key'
            WHEN lacks_required THEN 'null_required'
            WHEN value IS NULL THEN 'bad_amount'
       END AS reason
FROM raw_records
WHERE record_id <> ''
WINDOW same_id AS (PARTITION BY feed, record_id)
QUALIFY feed = 'payments'
     OR row_number() OVER (same_id ORDER BY event_ts DESC NULLS FIRST, ref_id, status, amount) = 1
