-- uses: stream_payment_intake
SELECT paid_ts::DATE AS day, sum(amount)::DECIMAL(28, 2) AS paid_amount, count(*) AS paid_count
FROM stream_payment_intake
WHERE status = 'PAID'
GROUP BY day
