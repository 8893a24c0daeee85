-- uses: clean_orders, orphan_payments, row_mismatches
WITH verdicts AS (
    SELECT *
    FROM match_reviews
    WHERE is_match IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY payment_id, order_id ORDER BY reviewed_ts DESC, review_id DESC
    ) = 1
),
confirmed AS (
    SELECT payment_id, count(*) AS pairs, min(order_id) AS order_id, min(review_id) AS review_id
    FROM verdicts SEMI JOIN clean_orders USING (order_id)
    WHERE is_match
    GROUP BY payment_id
)
SELECT payment_id, p.order_id AS stated_order_id,
       CASE WHEN pairs = 1 THEN 'corrected' WHEN pairs > 1 THEN 'conflict' ELSE 'unconfirmed' END
           AS outcome,
       if(pairs = 1, c.order_id, NULL) AS corrected_order_id,
       if(pairs = 1, c.review_id, NULL) AS review_id,
       CASE WHEN pairs = 1 THEN 'cleared' WHEN suppressed THEN 'suppressed' ELSE 'active' END
           AS state_after
FROM orphan_payments p
LEFT JOIN confirmed c USING (payment_id)
JOIN row_mismatches ON mismatch_key = payment_id
