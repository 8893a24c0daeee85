-- uses: raw_records
SELECT feed, loaded_ts,
       unnest([if(feed = 'orders', 'order_id', 'payment_id'),
               if(feed = 'orders', 'customer_id', 'order_id'), 'status', 'amount']) AS column_name,
       unnest([record_id, ref_id, status, amount]) AS text
FROM raw_records
