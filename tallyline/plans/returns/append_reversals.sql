-- uses: kept_lines
SELECT ingest_seq AS source_seq, false AS is_added, order_item_id, order_id, created_at, customer_id, channel_id, sku,
    item_name, quantity, unit_price, cost_price::DOUBLE AS cost_price, status, promo_label
FROM kept_lines
UNION ALL
SELECT ingest_seq, true,
    repeat('R', (SELECT greatest(1, max(length(regexp_extract(order_item_id, '^R+-')))) FROM kept_lines))
        || '-' || ingest_seq,
    order_id, strftime(returned_at, '%Y-%m-%d %H:%M:%S'), customer_id, channel_id, sku,
    item_name, -quantity, unit_price, cost_price, 'reversal', NULL
FROM kept_lines l
JOIN (SELECT order_item_id, min(returned_at) AS returned_at FROM return_notices GROUP BY ALL) USING (order_item_id)
WHERE status = 'returned' AND order_id IS NOT NULL AND sku IS NOT NULL AND returned_at IS NOT NULL
    AND NOT EXISTS (FROM kept_lines r WHERE r.status = 'reversal' AND r.order_id = l.order_id AND r.sku = l.sku)
