-- uses: counted_lines
WITH totals AS (
    SELECT min(date)::TEXT AS period_start, max(date)::TEXT AS period_end,
        coalesce(sum(line_gmv) FILTER (is_sale), 0) AS gmv, coalesce(sum(line_commission), 0) AS commission,
        coalesce(sum(line_net_revenue), 0) AS revenue, coalesce(sum(line_gross_profit), 0) AS profit,
        coalesce(sum(line_contribution_margin), 0) AS margin,
        count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS unique_customers,
        coalesce(sum(quantity) FILTER (is_sale), 0)::BIGINT AS units_sold
    FROM counted_lines
)
SELECT period_start, period_end, half_even(gmv, 1, 2) AS gross_gmv, half_even(commission, 1, 2) AS commission_paid,
    half_even(revenue, 1, 2) AS net_revenue, half_even(profit, 1, 2) AS gross_profit,
    half_even(margin, 1, 2) AS contribution_margin, coalesce(half_even(100 * margin, gmv, 1), 0) AS margin_pct,
    orders, unique_customers, units_sold, coalesce(half_even(gmv, orders, 2), 0) AS aov
FROM totals
