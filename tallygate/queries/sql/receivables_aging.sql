-- uses: account_bookings
WITH booked AS (
    SELECT *, DATE '2025-01-15' - ts::DATE AS age FROM account_bookings WHERE age >= 0
), newest_first AS (
    SELECT *, if(kind = 'ORDER' AND change > 0, change, 0) AS billed,
           sum(change) OVER (PARTITION BY customer_id) AS debt,
           sum(billed) OVER (PARTITION BY customer_id ORDER BY ts DESC ROWS UNBOUNDED PRECEDING)
               - billed AS newer
    FROM booked
)
SELECT customer_id, sum(change)::DECIMAL(28, 2) AS balance,
       sum(if(age <= 30, owed, 0))::DECIMAL(28, 2) AS owed_to_30_days,
       sum(if(age BETWEEN 31 AND 60, owed, 0))::DECIMAL(28, 2) AS owed_to_60_days,
       sum(if(age BETWEEN 61 AND 90, owed, 0))::DECIMAL(28, 2) AS owed_to_90_days,
       (greatest(sum(change), 0) - sum(if(age <= 90, owed, 0)))::DECIMAL(28, 2) AS owed_longer
FROM (SELECT *, least(billed, greatest(debt - newer, 0)) AS owed FROM newest_first)
GROUP BY customer_id
HAVING sum(change) <> 0
