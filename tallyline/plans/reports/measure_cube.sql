-- uses: counted_lines
SELECT grouping(year_month) = 0 AS by_month, grouping(channel_id) = 0 AS by_channel, grouping(sku) = 0 AS by_sku,
    year_month, channel_id, sku,
    coalesce(sum(line_gmv) FILTER (is_sale), 0)::DOUBLE AS gross_gmv,
    coalesce(sum(quantity) FILTER (is_sale), 0)::BIGINT AS units,
    coalesce(sum(line_net_revenue), 0)::DOUBLE AS net_revenue,
    coalesce(sum(line_contribution_margin), 0)::DOUBLE AS contribution_margin,
    count(DISTINCT order_id) AS orders
FROM counted_lines
GROUP BY CUBE (year_month, channel_id, sku)
HAVING count(*) > 0
