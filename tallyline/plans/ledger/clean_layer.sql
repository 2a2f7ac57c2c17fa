-- uses: flagged_rows
SELECT ingest_seq, exported_on, order_item_id, order_id, created_at, customer_id, channel_id, sku, item_name,
    quantity, unit_price, cost_price::DOUBLE AS cost_price, status, promo_label,
    unit_price_num::DOUBLE AS unit_price_num, created_ts, date, year_month,
    is_blank_sku, is_ghost_sku, is_excluded, is_canceled, is_reversal, is_sale, is_counted,
    line_gmv::DOUBLE AS line_gmv, line_cogs::DOUBLE AS line_cogs
FROM flagged_rows
WHERE is_kept
