-- uses: ledger_lines
WITH sizes AS (
    SELECT population, order_id, count(*) AS n
    FROM (
        SELECT order_id, unnest(['kept', IF(is_counted, 'counted', NULL), IF(is_counted AND is_sale, 'sales', NULL)])
            AS population
        FROM ledger_lines
    )
    GROUP BY ALL
)
SELECT population, coalesce(sum(n), 0)::BIGINT AS line_count,
    coalesce(sum(n) FILTER (order_id IS NULL), 0)::BIGINT AS lines_without_order,
    count(order_id) AS orders,
    count(order_id) FILTER (n > 1) AS multi_item_orders,
    coalesce(sum(n) FILTER (order_id IS NOT NULL AND n > 1), 0)::BIGINT AS multi_item_lines,
    coalesce(max(n) FILTER (order_id IS NOT NULL), 0) AS max_lines,
    coalesce(100 * (avg(n) FILTER (order_id IS NOT NULL) - 1), 0) AS inflation_pct
FROM (VALUES ('kept'), ('counted'), ('sales')) p(population) LEFT JOIN sizes USING (population)
GROUP BY population
