-- uses: order_day_totals, day_totals
SELECT day,
       row_number() OVER (PARTITION BY day
                          ORDER BY abs(o.a_amount - o.b_amount) DESC, order_id)::INT AS position,
       order_id, o.a_amount::DECIMAL(28, 2) AS payment_amount,
       o.b_amount::DECIMAL(18, 2) AS order_amount,
       (o.a_amount - o.b_amount)::DECIMAL(28, 2) AS contribution, d.delta AS day_delta
FROM order_day_totals o JOIN day_totals d USING (day)
WHERE d.delta <> 0 AND d.b_amount <> 0 AND o.a_amount <> o.b_amount
QUALIFY position <= 5
