-- uses: orphan_payments, unpaid_orders
-- DuckDB's levenshtein counts bytes, so one edit is spelled out: ids agree around one place.
WITH ids AS (
    SELECT upper(trim(order_id, ' ')) AS id FROM orphan_payments
    UNION
    SELECT upper(trim(order_id, ' ')) FROM unpaid_orders
), around AS (
    SELECT id, left(id, place) AS head,
           unnest([substr(id, place + 1), substr(id, place + 2)]) AS tail
    FROM (SELECT id, unnest(generate_series(0, length(id))) AS place FROM ids WHERE id <> '')
), near AS (
    SELECT DISTINCT a.id AS stated, b.id AS actual FROM around a JOIN around b USING (head, tail)
)
SELECT payment_id, o.order_id, p.order_id AS stated_order_id,
       (stated <> actual)::INT AS edit_distance, p.amount = o.amount AS same_amount,
       p.day = o.order_ts::DATE AS same_day
FROM near
JOIN orphan_payments p ON upper(trim(p.order_id, ' ')) = stated
JOIN unpaid_orders o ON upper(trim(o.order_id, ' ')) = actual
