-- uses: sales_orders
WITH periods AS (
    FROM promo_periods WHERE start_date <= end_date
), trading_days AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS order_date
    FROM sales_orders
), days AS (
    SELECT order_date, count(order_id) AS orders, sum(gmv) AS gmv,
        NOT EXISTS (FROM periods WHERE order_date BETWEEN start_date AND end_date) AS is_quiet
    FROM trading_days LEFT JOIN sales_orders USING (order_date)
    GROUP BY order_date
)
SELECT ingest_seq AS period_seq, label, end_date - start_date + 1 AS campaign_days,
    count(*) FILTER (is_quiet) AS baseline_days,
    coalesce(sum(orders) FILTER (order_date >= start_date), 0)::BIGINT AS campaign_orders,
    coalesce(sum(gmv) FILTER (order_date >= start_date), 0)::DOUBLE AS campaign_gmv,
    coalesce(sum(orders) FILTER (is_quiet), 0)::BIGINT AS baseline_orders,
    coalesce(sum(gmv) FILTER (is_quiet), 0)::DOUBLE AS baseline_gmv,
    IF(baseline_gmv > 0, (campaign_gmv / campaign_days) / (baseline_gmv / baseline_days), NULL) AS gmv_ratio
FROM periods LEFT JOIN days ON order_date BETWEEN start_date - 28 AND end_date
GROUP BY ingest_seq, label, start_date, end_date
