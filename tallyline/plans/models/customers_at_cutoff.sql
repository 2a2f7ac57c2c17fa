-- The customers who get a propensity, and whether they came back.
-- uses: sales_orders
WITH aged AS (
    SELECT *, max(order_date) OVER () - 90 - order_date AS age FROM sales_orders WHERE customer_id IS NOT NULL
)
SELECT customer_id, count(*) FILTER (age >= 0) AS past_orders, min(age) FILTER (age >= 0) AS recency_days,
    min(age) < 0 AS came_back
FROM aged
GROUP BY customer_id
HAVING past_orders > 0
