SELECT load_day, count(*) AS payment_rows, count(*) FILTER (wait <= 0) AS no_wait_rows,
       count(*) FILTER (wait BETWEEN 1 AND 3600) AS within_hour_rows,
       count(*) FILTER (wait BETWEEN 3601 AND 86400) AS within_day_rows,
       count(*) FILTER (wait > 86400) AS longer_rows,
       count(*) FILTER (wait IS NULL) AS still_waiting_rows,
       coalesce(max(wait) FILTER (wait > 0), 0) AS max_wait_seconds
FROM (
    SELECT loaded_ts::DATE AS load_day,
           floor(((SELECT epoch_us(min(loaded_ts)) FROM orders_raw WHERE order_id = p.order_id)
                  - epoch_us(loaded_ts)) / 1e6)::BIGINT AS wait
    FROM payments_raw p
    WHERE payment_id <> '' AND order_id <> '' AND upper(status) = 'PAID'
)
GROUP BY load_day
