-- uses: raw_records
SELECT feed, time_bucket(INTERVAL 6 HOUR, loaded_ts) - to_hours(hours_back) AS window_start,
       count(*) AS row_count, count(*) FILTER (coalesce(record_id, '') = '') AS blank_key_rows,
       count(*) FILTER (bad_status) AS bad_status_rows,
       count(*) FILTER (value IS NULL) AS bad_amount_rows,
       count(*) FILTER (lacks_required) AS null_field_rows,
       blank_key_rows + bad_status_rows + bad_amount_rows + null_field_rows = 0 AS passed
FROM (SELECT *, unnest([0, 6, 12, 18]) AS hours_back FROM raw_records)
GROUP BY feed, window_start
