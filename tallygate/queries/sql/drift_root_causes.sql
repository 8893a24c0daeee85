-- uses: day_totals, paid_payments, clean_orders, paid_orders
WITH by_payment AS (
    SELECT p.day, sum(p.amount) FILTER (o.status IS NULL) AS orphaned,
           sum(p.amount) FILTER (o.status <> 'PAID') AS wrong_status,
           sum(p.amount) FILTER (o.status = 'PAID' AND o.order_ts::DATE <> p.day) AS moved_in
    FROM paid_payments p LEFT JOIN clean_orders o USING (order_id)
    GROUP BY p.day
), per_order AS (
    SELECT o.day, o.amount, sum(p.amount) AS received,
           sum(p.amount) FILTER (p.day <> o.day) AS on_other_days
    FROM paid_orders o LEFT JOIN paid_payments p USING (order_id)
    GROUP BY order_id, o.day, o.amount
), by_order AS (
    SELECT day, -sum(on_other_days) AS moved_out,
           -sum(amount) FILTER (received IS NULL) AS unpaid, sum(received - amount) AS gap
    FROM per_order
    GROUP BY day
)
SELECT day, delta,
       coalesce(orphaned, 0)::DECIMAL(28, 2) AS orphan_amount,
       coalesce(wrong_status, 0)::DECIMAL(28, 2) AS wrong_status_amount,
       coalesce(moved_in, 0)::DECIMAL(28, 2) AS moved_in_amount,
       coalesce(moved_out, 0)::DECIMAL(28, 2) AS moved_out_amount,
       coalesce(unpaid, 0)::DECIMAL(28, 2) AS unpaid_amount,
       coalesce(gap, 0)::DECIMAL(28, 2) AS amount_gap
FROM day_totals LEFT JOIN by_payment USING (day) LEFT JOIN by_order USING (day)
