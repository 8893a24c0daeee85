-- uses: raw_records, clean_orders
WITH earlier AS (
    SELECT record_id AS order_id, ref_id AS customer_id, event_ts AS order_ts,
           upper(status) AS status, value AS amount
    FROM (SELECT DISTINCT ON (record_id) * FROM raw_records
          WHERE feed = 'orders' AND record_id <> '' AND loaded_ts < TIMESTAMP '2024-10-01'
          ORDER BY record_id, event_ts DESC NULLS FIRST, ref_id, status, amount)
    WHERE NOT lacks_required AND value IS NOT NULL
)
SELECT order_id,
       CASE WHEN a.status IS NULL THEN 'inserted' WHEN b.status IS NULL THEN 'deleted'
            ELSE 'updated' END AS change_type,
       a.customer_id AS old_customer_id, b.customer_id AS new_customer_id,
       a.order_ts AS old_order_ts, b.order_ts AS new_order_ts,
       a.status AS old_status, b.status AS new_status,
       a.amount AS old_amount, b.amount AS new_amount
FROM earlier a FULL JOIN clean_orders b USING (order_id)
WHERE (a.customer_id, a.order_ts, a.status, a.amount)
      IS DISTINCT FROM (b.customer_id, b.order_ts, b.status, b.amount)
