-- uses: daily_paid_lines
WITH calendar AS (
    SELECT unnest((SELECT generate_series(min(date), max(date), INTERVAL 1 DAY) FROM daily_paid_lines))::DATE AS date,
        channel_id
    FROM (SELECT DISTINCT channel_id FROM channel_master WHERE channel_id IS NOT NULL)
)
SELECT date, channel_id, coalesce(paid_orders, 0) AS paid_orders
FROM calendar LEFT JOIN daily_paid_lines USING (date, channel_id)
