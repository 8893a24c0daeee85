-- uses: day_totals
WITH series AS (
    SELECT day, coalesce(delta, 0) AS delta
    FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
          FROM day_totals)
    LEFT JOIN day_totals USING (day)
)
SELECT day, delta,
       (sum(delta) OVER (ORDER BY day ROWS 6 PRECEDING))::DECIMAL(28, 2) AS week_delta,
       (sum(delta) OVER (ORDER BY day))::DECIMAL(28, 2) AS running_delta,
       (count(*) FILTER (delta <> 0) OVER (PARTITION BY level_days ORDER BY day))::INT
           AS drift_streak
FROM (SELECT *, count(*) FILTER (delta = 0) OVER (ORDER BY day) AS level_days FROM series)
