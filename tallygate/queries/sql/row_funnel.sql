-- uses: raw_records, judged_records
WITH received AS (
    SELECT feed, count(loaded_ts) AS raw_rows, count(*) FILTER (record_id <> '') AS keyed_rows
    FROM (VALUES ('orders'), ('payments')) feeds(feed) LEFT JOIN raw_records USING (feed)
    GROUP BY feed
)
SELECT feed, raw_rows, raw_rows - keyed_rows AS blank_key_rows,
       keyed_rows - count(record_id) AS superseded_rows,
       count(reason) AS quarantined_rows,
       count(record_id) - count(reason) AS clean_rows,
       count(record_id) FILTER (reason IS NULL AND coalesce(amount, '') = '') AS zero_filled_rows
FROM received LEFT JOIN judged_records USING (feed)
GROUP BY feed, raw_rows, keyed_rows
