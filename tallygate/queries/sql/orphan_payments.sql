-- uses: paid_payments, clean_orders
SELECT * FROM paid_payments ANTI JOIN clean_orders USING (order_id)
