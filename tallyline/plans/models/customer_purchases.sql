-- What each customer bought, before and within the days that test the recommendations.
-- uses: sales_lines
SELECT DISTINCT customer_id, sku, max(date) OVER () - date < 90 AS is_held_out
FROM sales_lines
WHERE customer_id IS NOT NULL AND date IS NOT NULL
