-- uses: raw_texts
WITH text_columns AS (
    SELECT 'orders' AS feed, unnest(['order_id', 'customer_id', 'status', 'amount']) AS column_name
    UNION ALL
    SELECT 'payments', unnest(['payment_id', 'order_id', 'status', 'amount'])
), commonest AS (
    SELECT DISTINCT ON (feed, column_name)
           feed, column_name, text AS top_value, count(*) AS top_count
    FROM raw_texts
    WHERE text IS NOT NULL
    GROUP BY feed, column_name, text
    ORDER BY feed, column_name, top_count DESC, text
)
SELECT feed, column_name, count(loaded_ts) AS row_count,
       count(loaded_ts) - count(text) AS null_count,
       count(*) FILTER (text = '') AS empty_count,
       count(*) FILTER (text LIKE ' %' OR text LIKE '% ') AS padded_count,
       count(DISTINCT text) AS distinct_count, max(length(text))::INT AS max_length,
       top_value, top_count
FROM text_columns
LEFT JOIN raw_texts USING (feed, column_name)
LEFT JOIN commonest USING (feed, column_name)
GROUP BY ALL
