-- uses: ledger_lines
SELECT order_id, count(*) AS line_count, count(DISTINCT customer_id) > 1 AS mixed_customers,
    count(DISTINCT channel_id) > 1 AS mixed_channels, count(DISTINCT is_canceled) > 1 AS partly_canceled,
    coalesce(sum(line_gmv) FILTER (is_counted), 0)::DOUBLE AS counted_gmv
FROM ledger_lines
WHERE order_id IS NOT NULL AND is_sale
GROUP BY order_id
HAVING mixed_customers OR mixed_channels OR partly_canceled
