-- uses: order_day_totals, recon_summary
SELECT metric_date, metric_name, count(*) AS broken_ids,
       sum(greatest(gap, 0))::DECIMAL(28, 2) AS surplus,
       sum(greatest(-gap, 0))::DECIMAL(28, 2) AS shortfall
FROM (
    SELECT metric_date, metric_name,
           if(metric_name = 'paid_count_daily', a_count - b_count, a_amount - b_amount) AS gap
    FROM recon_summary JOIN order_day_totals ON day = metric_date
    WHERE passed
)
WHERE gap <> 0
GROUP BY ALL
