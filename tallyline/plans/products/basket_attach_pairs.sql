-- uses: basket_items
WITH items AS (SELECT *, count(*) OVER (PARTITION BY sku) AS orders FROM basket_items)
SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS pair_orders, a.orders AS orders_a, b.orders AS orders_b,
    count(*) / a.orders AS attach_rate_a, count(*) / b.orders AS attach_rate_b,
    count(*) * (SELECT count(DISTINCT order_id) FROM items) / (a.orders * b.orders) AS lift
FROM items a JOIN items b ON a.order_id = b.order_id AND a.sku < b.sku
GROUP BY a.sku, b.sku, a.orders, b.orders
HAVING count(*) >= 5
