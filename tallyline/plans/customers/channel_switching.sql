-- uses: sales_orders
WITH steps AS (
    SELECT *, lag(channel_id) OVER (PARTITION BY customer_id ORDER BY order_ts, order_id) AS from_channel_id
    FROM sales_orders
    WHERE customer_id IS NOT NULL AND channel_id IS NOT NULL AND order_ts IS NOT NULL
)
SELECT from_channel_id, channel_id AS to_channel_id, count(*) AS moves, count(DISTINCT customer_id) AS customers,
    sum(gmv)::DOUBLE AS next_gmv, count(*) / sum(count(*)) OVER (PARTITION BY from_channel_id) AS share
FROM steps
WHERE from_channel_id IS NOT NULL
GROUP BY 1, 2
