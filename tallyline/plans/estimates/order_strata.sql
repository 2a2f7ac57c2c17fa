-- The population of the audit sample, with each order's relative place in its stratum.
-- uses: sales_orders
SELECT order_id, channel_id, strftime(order_date, '%Y-%m') AS year_month, o.gmv::DOUBLE AS gmv,
    count(*) OVER stratum AS stratum_orders,
    (row_number() OVER (stratum ORDER BY order_id) - 0.5) / stratum_orders AS place_by_id,
    (row_number() OVER (stratum ORDER BY o.gmv, order_id) - 0.5) / stratum_orders AS place_by_value
FROM sales_orders o
WINDOW stratum AS (PARTITION BY channel_id, year_month)
