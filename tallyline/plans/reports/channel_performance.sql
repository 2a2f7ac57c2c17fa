-- uses: counted_lines
WITH totals AS (
    SELECT channel_id, channel_name, is_own_store_bool, coalesce(sum(line_gmv), 0) AS gmv,
        coalesce(sum(line_commission), 0) AS fees, coalesce(sum(line_net_revenue), 0) AS revenue,
        coalesce(sum(line_contribution_margin), 0) AS margin,
        count(DISTINCT order_id) AS orders, coalesce(sum(quantity), 0)::BIGINT AS units
    FROM counted_lines
    WHERE channel_name IS NOT NULL
    GROUP BY ALL
)
SELECT channel_id, channel_name, is_own_store_bool, half_even(gmv, 1, 2) AS gross_gmv,
    half_even(fees, 1, 2) AS commission, half_even(revenue, 1, 2) AS net_revenue,
    half_even(margin, 1, 2) AS contribution_margin, orders, units,
    coalesce(half_even(100 * margin, gmv, 1), 0) AS margin_pct, coalesce(half_even(gmv, orders, 2), 0) AS aov
FROM totals
