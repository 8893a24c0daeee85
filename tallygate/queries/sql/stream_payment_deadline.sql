-- uses: stream_payment_intake
SELECT *
FROM (SELECT DISTINCT order_id, order_ts::TIMESTAMP AS order_ts,
             order_ts::TIMESTAMP + INTERVAL 24 HOUR AS deadline_ts
      FROM orders_raw
      WHERE order_id <> '' AND order_ts IS NOT NULL AND upper(status) = 'PAID') watched
ANTI JOIN (SELECT * FROM stream_payment_intake WHERE status = 'PAID') p
       ON p.order_id = watched.order_id AND paid_ts BETWEEN order_ts AND deadline_ts
