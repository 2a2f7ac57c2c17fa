-- uses: basket_items
WITH items AS (
    SELECT *, count(DISTINCT order_id) OVER () AS baskets FROM basket_items
), twos AS (
    SELECT a.order_id, b.baskets, [a.sku, b.sku] AS skus
    FROM items a JOIN items b ON a.order_id = b.order_id AND a.sku < b.sku
    QUALIFY count(*) OVER (PARTITION BY a.sku, b.sku) >= greatest(5, b.baskets / 100000)
), threes AS (
    SELECT a.order_id, b.baskets, a.skus || [b.sku] AS skus
    FROM twos a JOIN items b ON a.order_id = b.order_id AND a.skus[2] < b.sku
    QUALIFY count(*) OVER (PARTITION BY a.skus, b.sku) >= greatest(5, b.baskets / 100000)
), fours AS (
    SELECT a.order_id, b.baskets, a.skus || [b.sku] AS skus
    FROM threes a JOIN items b ON a.order_id = b.order_id AND a.skus[3] < b.sku
    QUALIFY count(*) OVER (PARTITION BY a.skus, b.sku) >= greatest(5, b.baskets / 100000)
)
SELECT skus[1] AS sku_1, skus[2] AS sku_2, skus[3] AS sku_3, skus[4] AS sku_4, len(skus)::INT AS bundle_size,
    count(*) AS orders, count(*) / baskets AS support
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY skus, baskets
