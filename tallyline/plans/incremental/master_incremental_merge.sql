-- However the exports are cut into batches, the stored table ends as the master layer.
-- uses: master_layer
SELECT ingest_seq, order_item_id, order_id, year_month, channel_id, sku, status, voucher_id, is_counted, is_sale,
    line_gmv, line_net_revenue, line_contribution_margin
FROM master_layer
