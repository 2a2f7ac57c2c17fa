-- The true numbers of buyers in the trailing windows.
-- uses: sales_lines
WITH bought AS (
    SELECT DISTINCT date, customer_id FROM sales_lines WHERE customer_id IS NOT NULL
), days AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS today FROM bought
)
SELECT today,
    count(DISTINCT customer_id) FILTER (today - date < 7) AS buyers_7d,
    count(DISTINCT customer_id) FILTER (today - date < 28) AS buyers_28d,
    count(DISTINCT customer_id) AS buyers_90d
FROM days LEFT JOIN bought ON date BETWEEN today - 89 AND today
GROUP BY today
