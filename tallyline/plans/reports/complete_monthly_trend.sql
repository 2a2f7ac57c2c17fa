-- uses: counted_lines
SELECT year_month,
    coalesce(half_even(sum(line_gmv) FILTER (is_sale), 1, 2), 0) AS gross_gmv,
    coalesce(sum(quantity) FILTER (is_sale), 0)::BIGINT AS units,
    coalesce(half_even(sum(line_net_revenue), 1, 2), 0) AS net_revenue,
    coalesce(half_even(sum(line_contribution_margin), 1, 2), 0) AS contribution_margin,
    count(DISTINCT order_id) AS orders
FROM counted_lines
GROUP BY year_month
