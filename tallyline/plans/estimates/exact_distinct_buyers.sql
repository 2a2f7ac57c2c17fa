-- The true numbers behind the estimates by month and channel.
-- uses: counted_lines
SELECT ['month_channel', 'month', 'channel', 'all'][grouping(year_month, channel_id) + 1] AS level,
    year_month, channel_id, count(*) AS line_count,
    count(DISTINCT customer_id) AS customers, count(DISTINCT order_id) AS orders
FROM counted_lines
WHERE year_month IS NOT NULL AND channel_id IS NOT NULL
GROUP BY CUBE (year_month, channel_id)
