-- uses: ledger_lines
SELECT year_month, count(*) FILTER (is_listed) AS lines_removed,
    count(DISTINCT customer_id) FILTER (is_listed) AS customers_removed,
    coalesce(sum(line_net_revenue), 0)::DOUBLE AS net_revenue_before,
    coalesce(sum(line_net_revenue) FILTER (is_counted), 0)::DOUBLE AS net_revenue_after
FROM ledger_lines
WHERE NOT (is_canceled OR is_zero_priced OR is_blank_sku OR is_ghost_sku)
GROUP BY year_month
