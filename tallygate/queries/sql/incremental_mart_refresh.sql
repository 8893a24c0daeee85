-- uses: raw_records, revenue_mart
SELECT day, old_amount, old_count, paid_amount, paid_count,
       CASE WHEN old_count IS NULL THEN 'inserted'
            WHEN paid_count IS NULL THEN 'removed'
            WHEN old_count = paid_count AND old_amount = paid_amount THEN 'unchanged'
            ELSE 'restated'
       END AS change_type
FROM (
    SELECT event_ts::DATE AS day, sum(value)::DECIMAL(28, 2) AS old_amount, count(*) AS old_count
    FROM (SELECT * FROM raw_records
          WHERE feed = 'payments' AND record_id <> '' AND loaded_ts < TIMESTAMP '2024-10-01'
          QUALIFY count(*) OVER (PARTITION BY record_id) = 1)
    WHERE NOT lacks_required AND value IS NOT NULL AND upper(status) = 'PAID'
    GROUP BY day
)
FULL JOIN revenue_mart USING (day)
