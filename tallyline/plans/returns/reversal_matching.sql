-- uses: kept_lines
SELECT order_id, sku, count(*) FILTER (status = 'returned') AS returned_lines,
    count(*) FILTER (status = 'reversal') AS reversal_lines,
    coalesce(sum(quantity) FILTER (status = 'returned'), 0)::BIGINT AS returned_units,
    coalesce(-sum(quantity) FILTER (status = 'reversal'), 0)::BIGINT AS reversed_units,
    coalesce(sum(line_gmv), 0)::DOUBLE AS open_gmv,
    CASE WHEN returned_lines = 0 THEN 'no_return' WHEN reversed_units = returned_units THEN 'matched'
        WHEN reversed_units < returned_units THEN 'under_reversed' ELSE 'over_reversed' END AS finding
FROM kept_lines
WHERE status IN ('returned', 'reversal') AND order_id IS NOT NULL AND sku IS NOT NULL
GROUP BY order_id, sku
