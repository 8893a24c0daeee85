-- uses: account_bookings
WITH dated AS (SELECT *, date_trunc('month', ts)::DATE AS booked FROM account_bookings)
SELECT m.customer_id, month,
       sum(if(booked < month, change, 0))::DECIMAL(28, 2) AS opening_balance,
       sum(if(booked = month AND kind = 'ORDER', change, 0))::DECIMAL(28, 2) AS ordered_amount,
       sum(if(booked = month AND kind = 'PAID', -change, 0))::DECIMAL(28, 2) AS paid_amount,
       sum(if(booked = month AND kind = 'REFUND', change, 0))::DECIMAL(28, 2) AS refunded_amount,
       sum(change)::DECIMAL(28, 2) AS closing_balance
FROM (SELECT DISTINCT customer_id, booked AS month FROM dated) m
JOIN dated d ON m.customer_id IS NOT DISTINCT FROM d.customer_id AND booked <= month
GROUP BY m.customer_id, month
