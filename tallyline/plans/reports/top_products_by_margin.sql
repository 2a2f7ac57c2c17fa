-- uses: product_performance
SELECT row_number() OVER (ORDER BY margin_pct DESC, p.rank_no) AS rank_no,
    sku, item_name, category, units, gross_gmv, contribution_margin, margin_pct
FROM product_performance p
WHERE units >= 5
ORDER BY 1
LIMIT 10
