-- uses: clean_payments
SELECT *, paid_ts::DATE AS day FROM clean_payments WHERE status = 'PAID'
