-- uses: sales_orders
WITH joined AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id)) AS cohort
    FROM sales_orders
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, date_diff('month', cohort, order_date)::INT AS months_since,
    cohort_size,
    count(DISTINCT customer_id) AS active_customers, count(*) AS orders, sum(gmv)::DOUBLE AS gmv,
    100 * active_customers / cohort_size AS retention_pct
FROM (SELECT *, count(DISTINCT customer_id) OVER (PARTITION BY cohort) AS cohort_size FROM joined)
GROUP BY 1, 2, 3
