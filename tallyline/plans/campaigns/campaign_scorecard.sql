-- uses: sales_orders
WITH labels AS (
    SELECT IF(is_promo, promo_label, NULL) AS campaign_label, count(*) AS orders, sum(o.gmv)::DOUBLE AS gmv,
        sum(units)::BIGINT AS units, sum(margin)::DOUBLE AS contribution_margin, sum(o.gmv) / count(*) AS aov,
        coalesce(100 * sum(margin) / nullif(sum(o.gmv), 0), 0) AS margin_pct
    FROM sales_orders o
    GROUP BY 1
)
SELECT *, aov - (SELECT aov FROM labels WHERE campaign_label IS NULL) AS aov_lift,
    (SELECT margin_pct FROM labels WHERE campaign_label IS NULL) - margin_pct AS margin_drag
FROM labels
