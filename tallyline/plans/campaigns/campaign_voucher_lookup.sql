-- uses: kept_lines
SELECT l.ingest_seq, order_id, promo_label, label IS NOT NULL AS is_known, voucher_id AS campaign_voucher_id
FROM kept_lines l LEFT JOIN promo_periods p ON label = promo_label
WHERE has_label
QUALIFY row_number() OVER (PARTITION BY l.ingest_seq ORDER BY p.ingest_seq) = 1
