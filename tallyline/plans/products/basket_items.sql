-- The different SKUs of each order.
-- uses: sales_lines
SELECT DISTINCT order_id, sku FROM sales_lines WHERE order_id IS NOT NULL
