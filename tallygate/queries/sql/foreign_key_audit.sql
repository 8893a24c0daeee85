WITH child_keys AS (
    SELECT unnest(['l_orderkey', 'l_partkey', 'l_suppkey']) AS name,
           unnest([l_orderkey, l_partkey, l_suppkey]) AS key FROM lineitem
    UNION ALL SELECT 'o_custkey', o_custkey FROM orders
    UNION ALL SELECT 'c_nationkey', c_nationkey FROM customer
    UNION ALL SELECT 's_nationkey', s_nationkey FROM supplier
    UNION ALL SELECT 'n_regionkey', n_regionkey FROM nation
), parent_keys AS (
    SELECT 'l_orderkey' AS name, o_orderkey AS key FROM orders
    UNION ALL SELECT 'l_partkey', p_partkey FROM part
    UNION ALL SELECT 'l_suppkey', s_suppkey FROM supplier
    UNION ALL SELECT 'o_custkey', c_custkey FROM customer
    UNION ALL SELECT unnest(['c_nationkey', 's_nationkey']), n_nationkey FROM nation
    UNION ALL SELECT 'n_regionkey', r_regionkey FROM region
), orphans AS (
    SELECT * FROM child_keys ANTI JOIN parent_keys USING (name, key) WHERE key IS NOT NULL
), childless AS (
    SELECT * FROM parent_keys ANTI JOIN child_keys USING (name, key)
)
SELECT *, null_rows + orphan_rows = 0 AS passed
FROM (
    SELECT child_column,
           (SELECT count(*) FROM child_keys WHERE name = child_column) AS child_rows,
           (SELECT count(*) FROM child_keys WHERE name = child_column AND key IS NULL) AS null_rows,
           (SELECT count(*) FROM orphans WHERE name = child_column) AS orphan_rows,
           (SELECT count(DISTINCT key) FROM orphans WHERE name = child_column) AS orphan_keys,
           (SELECT count(*) FROM childless WHERE name = child_column) AS unreferenced_parents
    FROM unnest(['l_orderkey', 'l_partkey', 'l_suppkey', 'o_custkey', 'c_nationkey',
                 's_nationkey', 'n_regionkey']) audited(child_column)
)
