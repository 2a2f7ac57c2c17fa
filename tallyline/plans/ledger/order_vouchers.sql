-- Each order's first redemption that is not an orphan.
-- uses: clean_vouchers
SELECT order_id, voucher_id FROM clean_vouchers
WHERE NOT orphan_voucher
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_seq) = 1
