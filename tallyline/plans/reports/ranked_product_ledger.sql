-- uses: product_performance
SELECT sku, item_name, category, units, gross_gmv, commission, net_revenue, cogs, contribution_margin,
    row_number() OVER (ORDER BY net_revenue DESC, sku, item_name) AS revenue_rank,
    row_number() OVER (ORDER BY contribution_margin DESC, sku, item_name) AS margin_rank,
    revenue_rank - margin_rank AS rank_gap
FROM product_performance
JOIN (
    SELECT sku, item_name, coalesce(half_even(sum(line_cogs), 1, 2), 0) AS cogs FROM sales_lines GROUP BY ALL
) USING (sku, item_name)
