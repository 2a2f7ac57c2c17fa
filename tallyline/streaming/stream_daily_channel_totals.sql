-- uses: counted_lines
SELECT date, channel_id, coalesce(sum(line_gmv) FILTER (is_sale), 0)::DOUBLE AS gross_gmv,
    coalesce(sum(quantity) FILTER (is_sale), 0)::BIGINT AS units,
    coalesce(sum(line_net_revenue), 0)::DOUBLE AS net_revenue,
    coalesce(sum(line_contribution_margin), 0)::DOUBLE AS contribution_margin,
    count(DISTINCT order_id) AS orders
FROM counted_lines
WHERE date IS NOT NULL AND channel_id IS NOT NULL
GROUP BY ALL
