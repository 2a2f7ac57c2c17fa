-- uses: sales_orders
WITH customers AS (
    SELECT customer_id, count(*) AS orders, sum(gmv) AS spent,
        (max(max(order_date)) OVER () - max(order_date))::INT AS recency_days
    FROM sales_orders
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY customer_id
)
SELECT customer_id, orders, spent::DOUBLE AS gmv, recency_days,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER ())::INT AS value_score
FROM customers
