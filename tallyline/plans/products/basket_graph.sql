-- The graph that anchor products are ranked in, with an edge in each direction.
-- uses: basket_items
SELECT a.sku, b.sku AS neighbour, count(*) AS weight
FROM basket_items a JOIN basket_items b USING (order_id)
WHERE a.sku <> b.sku
GROUP BY ALL
