SELECT row_number() OVER (ORDER BY metric_date, metric_name, run_ts, run_id) AS position,
       * REPLACE (run_ts::TIMESTAMP AS run_ts)
FROM past_metrics
