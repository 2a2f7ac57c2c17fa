-- uses: product_performance
SELECT rank_no, sku, item_name, category, gross_gmv, net_revenue, contribution_margin
FROM product_performance
WHERE rank_no <= 10
