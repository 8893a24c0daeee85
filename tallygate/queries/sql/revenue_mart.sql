-- uses: paid_payments
SELECT day, sum(amount)::DECIMAL(28, 2) AS paid_amount, count(*) AS paid_count
FROM paid_payments
GROUP BY day
