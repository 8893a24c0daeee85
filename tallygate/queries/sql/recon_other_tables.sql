WITH prices AS (
    SELECT l_orderkey AS order_key, l_extendedprice AS price, true AS is_line FROM lineitem
    UNION ALL
    SELECT o_orderkey, o_totalprice, false FROM orders
)
SELECT order_key, NOT bool_and(is_line) AS has_order, count(*) FILTER (is_line) AS line_count,
       sum(if(is_line, amount, 0))::DECIMAL(28, 2) AS system_a_value,
       sum(if(is_line, 0, amount))::DECIMAL(28, 2) AS system_b_value,
       (system_a_value - system_b_value)::DECIMAL(28, 2) AS delta,
       if(system_b_value = 0, 0, delta::DOUBLE / system_b_value) AS delta_pct,
       system_b_value = 0 OR abs(delta) * 100 <= abs(system_b_value) AS passed
FROM (SELECT *, if(abs(price) < 1e16, price, 0)::VARCHAR::DECIMAL(28, 2) AS amount FROM prices)
GROUP BY order_key
