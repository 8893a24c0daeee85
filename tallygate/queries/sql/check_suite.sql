-- uses: clean_orders, clean_payments
SELECT 'orders_clean_order_id_unique' AS test_name, count(*) = count(DISTINCT order_id) AS passed,
       'total=' || count(*) || ', distinct=' || count(DISTINCT order_id) AS details
FROM clean_orders
UNION ALL
SELECT 'orders_status_accepted', count(*) = 0, 'bad_rows=' || count(*)
FROM clean_orders WHERE status NOT IN ('PAID', 'CANCELLED')
UNION ALL
SELECT 'payments_status_accepted', count(*) = 0, 'bad_rows=' || count(*)
FROM clean_payments WHERE status NOT IN ('PAID', 'REFUND')
UNION ALL
SELECT 'payments_order_id_not_null', count(*) = 0, 'bad_rows=' || count(*)
FROM clean_payments WHERE coalesce(order_id, '') = ''
