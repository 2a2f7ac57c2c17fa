-- uses: kept_lines
SELECT l.ingest_seq, order_item_id, date, label AS campaign_label, voucher_id AS campaign_voucher_id
FROM kept_lines l LEFT JOIN promo_periods p ON date BETWEEN start_date AND end_date
QUALIFY row_number() OVER (PARTITION BY l.ingest_seq ORDER BY p.ingest_seq) = 1
