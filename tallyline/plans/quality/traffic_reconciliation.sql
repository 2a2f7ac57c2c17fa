-- uses: daily_paid_lines
WITH reported AS (
    SELECT date, channel_id, coalesce(sum(paid_orders), 0)::BIGINT AS traffic_paid
    FROM traffic_funnel
    WHERE date IS NOT NULL AND channel_id IS NOT NULL
    GROUP BY ALL
)
SELECT date, channel_id, traffic_paid, coalesce(paid_orders, 0) AS export_paid,
    traffic_paid - export_paid AS difference,
    CASE sign(difference) WHEN 0 THEN 'equal' WHEN 1 THEN 'traffic_higher' WHEN -1 THEN 'export_higher'
        ELSE 'no_traffic' END AS finding
FROM reported FULL JOIN daily_paid_lines USING (date, channel_id)
