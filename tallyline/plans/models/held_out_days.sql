-- The days and channels that get a forecast, with their true and baseline orders.
-- uses: sales_orders
WITH aged AS (
    SELECT *, max(order_date) OVER () - 28 AS cutoff FROM sales_orders WHERE channel_id IS NOT NULL
)
SELECT date, channel_id, count(*) FILTER (order_date = date) AS actual_orders,
    count(*) FILTER (order_date BETWEEN cutoff - 27 AND cutoff) / 28 AS baseline_orders
FROM (SELECT *, cutoff + unnest(range(1, 29))::INT AS date FROM aged)
GROUP BY date, channel_id
HAVING bool_or(order_date <= cutoff)
