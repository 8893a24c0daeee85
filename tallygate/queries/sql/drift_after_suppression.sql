-- uses: recon_summary, orphan_payments, live_exceptions
SELECT metric_date, metric_name, delta, passed,
       coalesce(if(metric_name = 'paid_count_daily', payments, received), 0)::DECIMAL(28, 2)
           AS suppressed_value,
       (delta - suppressed_value)::DECIMAL(28, 2) AS remaining_delta,
       remaining_delta = 0 OR (metric_name = 'paid_amount_daily' AND system_b_value = 0)
           AS passed_after
FROM recon_summary
LEFT JOIN (
    SELECT day, sum(amount) AS received, count(*) AS payments
    FROM orphan_payments JOIN live_exceptions ON mismatch_key = payment_id
    GROUP BY day
) ON day = metric_date
