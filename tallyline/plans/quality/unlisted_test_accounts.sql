-- uses: ledger_lines
SELECT customer_id, count(*) AS line_count, count(*) FILTER (is_zero_priced) AS zero_priced_lines,
    count(*) FILTER (is_counted) AS counted_lines, coalesce(sum(line_gmv) FILTER (is_counted), 0)::DOUBLE AS counted_gmv
FROM ledger_lines
WHERE customer_id IS NOT NULL AND NOT is_listed
GROUP BY customer_id
HAVING zero_priced_lines >= greatest(3, line_count / 2)
