-- uses: counted_lines
SELECT year_month, count(*) FILTER (is_late) AS late_lines,
    coalesce(sum(line_gmv) FILTER (is_sale AND NOT is_late), 0)::DOUBLE AS gmv_at_close,
    coalesce(sum(line_gmv) FILTER (is_sale), 0)::DOUBLE AS gmv_final,
    coalesce(sum(line_net_revenue) FILTER (NOT is_late), 0)::DOUBLE AS net_revenue_at_close,
    coalesce(sum(line_net_revenue), 0)::DOUBLE AS net_revenue_final,
    max(exported_on) AS last_changed_on
FROM (SELECT *, exported_on > date_trunc('month', date) + INTERVAL 1 MONTH AS is_late FROM counted_lines)
WHERE year_month IS NOT NULL
GROUP BY year_month
