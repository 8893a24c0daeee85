-- uses: clean_orders
SELECT *, order_ts::DATE AS day FROM clean_orders WHERE status = 'PAID'
