WITH weeks AS (
    SELECT date_trunc('week', date)::DATE AS week_start, channel_id,
        coalesce(sum(visitors), 0)::BIGINT AS visitors, coalesce(sum(views), 0)::BIGINT AS views,
        coalesce(sum(add_to_cart), 0)::BIGINT AS add_to_cart, coalesce(sum(paid_orders), 0)::BIGINT AS paid_orders
    FROM traffic_funnel
    WHERE date IS NOT NULL AND channel_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, IF(visitors > 0, 100 * paid_orders / visitors, NULL) AS paid_pct FROM weeks
