-- uses: kpi_summary, monthly_trend, product_performance, channel_performance, promotion_effect
WITH records AS (
    SELECT 'monthly' AS report, * FROM monthly_trend
    UNION ALL BY NAME SELECT 'product' AS report, * FROM product_performance
    UNION ALL BY NAME SELECT 'channel' AS report, * FROM channel_performance
    UNION ALL BY NAME SELECT 'promotion' AS report, gmv AS gross_gmv, units, orders FROM promotion_effect
    UNION ALL BY NAME SELECT 'kpi' AS report, *, units_sold AS units, commission_paid AS commission FROM kpi_summary
), totals AS (
    SELECT report, measure, sum(amount::DECIMAL(30,2)) AS total
    FROM records UNPIVOT (amount FOR measure IN (gross_gmv, units, net_revenue, contribution_margin, commission,
        orders))
    GROUP BY ALL
), wanted AS (
    SELECT report, unnest(['gross_gmv', 'units'] || further) AS measure
    FROM (VALUES
        ('monthly', ['net_revenue', 'contribution_margin', 'orders']),
        ('product', ['net_revenue', 'contribution_margin', 'commission']),
        ('channel', ['net_revenue', 'contribution_margin', 'commission', 'orders']),
        ('promotion', ['orders'])) r (report, further)
)
SELECT w.report, w.measure, coalesce(r.total, 0)::DOUBLE AS report_total, k.total::DOUBLE AS kpi_value,
    (coalesce(r.total, 0) - k.total)::DOUBLE AS difference
FROM wanted w
JOIN totals k ON k.report = 'kpi' AND k.measure = w.measure
LEFT JOIN totals r ON r.report = w.report AND r.measure = w.measure
