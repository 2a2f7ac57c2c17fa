-- The true line counts behind the heavy SKUs.
-- uses: sales_lines
SELECT channel_id, sku, sum(count(*)) OVER (PARTITION BY channel_id) AS channel_lines, count(*) AS line_count
FROM sales_lines
WHERE channel_id IS NOT NULL
GROUP BY channel_id, sku
