-- uses: counted_lines, sales_orders, monthly_trend, product_performance, channel_performance, promotion_effect
SELECT r.ingest_seq, min(r.ingest_seq) OVER (PARTITION BY r.order_item_id) AS kept_seq,
    l.ingest_seq IS NOT NULL AS in_kpi, monthly_row, IF(is_sale, p.rank_no, NULL) AS product_row, channel_row,
    IF(is_sale, promotion_row, NULL) AS promotion_row
FROM order_transaction r
LEFT JOIN counted_lines l ON l.ingest_seq = r.ingest_seq
LEFT JOIN (SELECT year_month, row_number() OVER (ORDER BY year_month) AS monthly_row FROM monthly_trend) m
    ON m.year_month = l.year_month
LEFT JOIN product_performance p ON p.sku = l.sku AND p.item_name = l.item_name
LEFT JOIN (SELECT channel_id, row_number() OVER (ORDER BY channel_id) AS channel_row FROM channel_performance) c
    ON c.channel_id = l.channel_id
LEFT JOIN sales_orders o ON o.order_id = l.order_id
LEFT JOIN (SELECT label, row_number() OVER (ORDER BY label) AS promotion_row FROM promotion_effect) e
    ON (e.label = 'Promotion') = o.is_promo
