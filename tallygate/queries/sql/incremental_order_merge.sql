-- uses: clean_orders
SELECT *
FROM clean_orders
JOIN (SELECT order_id, min(loaded_ts)::TIMESTAMP AS first_loaded_ts
      FROM orders_raw GROUP BY order_id) USING (order_id)
