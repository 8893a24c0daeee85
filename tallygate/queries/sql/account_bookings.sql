SELECT customer_id, ts, kind, change
FROM (SELECT customer_id, order_ts AS ts, 'ORDER' AS kind, amount AS change
      FROM account_orders WHERE status = 'PAID'
      UNION ALL
      SELECT customer_id, paid_ts, status, -amount
      FROM account_payments WHERE status IN ('PAID', 'REFUND'))
WHERE ts IS NOT NULL AND change IS NOT NULL
