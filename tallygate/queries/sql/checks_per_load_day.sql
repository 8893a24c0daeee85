-- uses: raw_records
SELECT loaded_ts::DATE AS load_day, test_name, count(*) AS checked_rows,
       CASE test_name
           WHEN 'orders_clean_order_id_unique' THEN count(*) - count(DISTINCT record_id)
           WHEN 'payments_order_id_not_null' THEN count(*) FILTER (coalesce(ref_id, '') = '')
           ELSE count(*) FILTER (bad_status)
       END AS bad_rows,
       bad_rows = 0 AS passed
FROM raw_records
JOIN (VALUES ('orders', 'orders_clean_order_id_unique'), ('orders', 'orders_status_accepted'),
             ('payments', 'payments_status_accepted'), ('payments', 'payments_order_id_not_null')
     ) tests(feed, test_name) USING (feed)
GROUP BY load_day, test_name
