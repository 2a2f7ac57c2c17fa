-- uses: kpi_summary
WITH totals AS (
    SELECT coalesce(sum(line_gmv) FILTER (is_sale), 0) AS gmv, coalesce(sum(line_net_revenue), 0) AS revenue,
        coalesce(sum(line_contribution_margin), 0) AS margin, coalesce(sum(line_commission), 0) AS commission,
        count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS unique_customers,
        coalesce(sum(quantity) FILTER (is_sale), 0) AS units_sold
    FROM ledger_lines
    WHERE NOT (is_canceled OR is_listed OR is_blank_sku OR is_ghost_sku)
), sheet AS (
    SELECT half_even(gmv, 1, 2) AS gross_gmv, half_even(revenue, 1, 2) AS net_revenue,
        half_even(margin, 1, 2) AS contribution_margin, half_even(commission, 1, 2) AS commission_paid,
        orders, unique_customers, units_sold, coalesce(half_even(gmv, orders, 2), 0) AS aov,
        coalesce(half_even(100 * margin, gmv, 1), 0) AS margin_pct
    FROM totals
), code AS (SELECT * EXCLUDE (period_start, period_end) FROM kpi_summary)
SELECT metric, code_value, sheet_value, (sheet_value::DECIMAL(30,2) - code_value::DECIMAL(30,2))::DOUBLE AS difference,
    difference = 0 AS agrees
FROM (UNPIVOT code ON COLUMNS(*) INTO NAME metric VALUE code_value)
JOIN (UNPIVOT sheet ON COLUMNS(*) INTO NAME metric VALUE sheet_value) USING (metric)
