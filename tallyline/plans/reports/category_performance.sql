-- uses: sales_lines
WITH totals AS (
    SELECT category, brand, count(DISTINCT sku) AS skus, coalesce(sum(quantity), 0)::BIGINT AS units,
        coalesce(sum(line_gmv), 0) AS gmv, coalesce(sum(line_net_revenue), 0) AS revenue,
        coalesce(sum(line_commission), 0) AS fees, coalesce(sum(line_contribution_margin), 0) AS margin
    FROM sales_lines
    GROUP BY ALL
)
SELECT category, brand, skus, units, half_even(gmv, 1, 2) AS gross_gmv, half_even(revenue, 1, 2) AS net_revenue,
    half_even(fees, 1, 2) AS commission, half_even(margin, 1, 2) AS contribution_margin,
    coalesce(half_even(100 * margin, gmv, 1), 0) AS margin_pct
FROM totals
