-- Both raw feeds in common columns. `value` is the amount, or null if that is malformed.
SELECT *,
       CASE WHEN coalesce(amount, '') = '' THEN 0
            WHEN regexp_full_match(amount, ' *[+-]?[0-9]{0,16}(\.[0-9]{0,2})? *')
                 AND regexp_matches(amount, '[0-9]')
            THEN TRY_CAST(trim(amount) AS DECIMAL(18, 2))
       END::DECIMAL(18, 2) AS value,
       ref_id IS NULL OR event_ts IS NULL OR status IS NULL AS lacks_required,
       upper(status) NOT IN ('PAID', if(feed = 'orders', 'CANCELLED', 'REFUND')) AS bad_status
FROM (
    SELECT 'orders' AS feed, order_id AS record_id, customer_id AS ref_id,
           order_ts::TIMESTAMP AS event_ts, status, amount, loaded_ts::TIMESTAMP AS loaded_ts
    FROM orders_raw
    UNION ALL
    SELECT 'payments', payment_id, order_id, paid_ts::TIMESTAMP, status, amount,
           loaded_ts::TIMESTAMP
    FROM payments_raw
)
