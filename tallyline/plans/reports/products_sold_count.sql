-- uses: product_performance
SELECT count(*) AS products_sold, count(DISTINCT sku) AS distinct_skus,
    count(DISTINCT sku) FILTER (spellings > 1) AS split_skus
FROM (SELECT sku, count(*) OVER (PARTITION BY sku) AS spellings FROM product_performance)
