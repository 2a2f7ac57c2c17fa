-- uses: kept_lines
SELECT d.ingest_seq, d.order_item_id, k.ingest_seq AS kept_seq,
    concat_ws(',',
        IF(d.order_id IS DISTINCT FROM k.order_id, 'order_id', NULL),
        IF(d.created_at IS DISTINCT FROM k.created_at, 'created_at', NULL),
        IF(d.customer_id IS DISTINCT FROM k.customer_id, 'customer_id', NULL),
        IF(d.channel_id IS DISTINCT FROM k.channel_id, 'channel_id', NULL),
        IF(d.sku IS DISTINCT FROM k.sku, 'sku', NULL),
        IF(d.item_name IS DISTINCT FROM k.item_name, 'item_name', NULL),
        IF(d.quantity IS DISTINCT FROM k.quantity, 'quantity', NULL),
        IF(d.unit_price IS DISTINCT FROM k.unit_price, 'unit_price', NULL),
        IF(d.cost_price IS DISTINCT FROM k.cost_price, 'cost_price', NULL),
        IF(d.status IS DISTINCT FROM k.status, 'status', NULL),
        IF(d.promo_label IS DISTINCT FROM k.promo_label, 'promo_label', NULL)) AS differing_columns,
    k.status AS kept_status, d.status AS dropped_status, (d.line_gmv - k.line_gmv)::DOUBLE AS gmv_difference
FROM typed_rows d
JOIN kept_lines k ON k.order_item_id IS NOT DISTINCT FROM d.order_item_id
WHERE differing_columns <> ''
