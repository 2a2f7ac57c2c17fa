-- uses: clean_layer
SELECT ingest_seq, order_item_id, order_id, sku, unit_price_num, created_ts, year_month,
    is_blank_sku, is_ghost_sku, is_excluded, is_canceled, is_reversal, is_counted, line_gmv, line_cogs
FROM clean_layer
