-- uses: sales_orders
SELECT order_id, customer_id, order_ts, row_number() OVER history AS order_no,
    (order_date - lag(order_date) OVER history)::INT AS days_since_previous,
    (sum(gmv) OVER history)::DOUBLE AS cumulative_gmv
FROM sales_orders
WHERE customer_id IS NOT NULL AND order_ts IS NOT NULL
WINDOW history AS (PARTITION BY customer_id ORDER BY order_ts, order_id)
