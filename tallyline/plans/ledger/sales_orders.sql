-- Sales lines at order grain, with exact amounts.
-- uses: sales_lines
SELECT order_id,
    coalesce(sum(line_gmv), 0) AS gmv,
    coalesce(sum(quantity), 0)::BIGINT AS units,
    any_value(promo_label ORDER BY ingest_seq) AS promo_label,
    count(*) AS line_count,
    any_value(customer_id ORDER BY ingest_seq) AS customer_id,
    any_value(channel_id ORDER BY ingest_seq) AS channel_id,
    min(created_ts) AS order_ts,
    min(date) AS order_date,
    coalesce(first(has_label ORDER BY ingest_seq) FILTER (l.promo_label IS NOT NULL), false) AS is_promo,
    coalesce(sum(line_contribution_margin), 0) AS margin
FROM sales_lines l
WHERE order_id IS NOT NULL
GROUP BY order_id
