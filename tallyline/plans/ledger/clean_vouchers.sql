-- uses: kept_lines
SELECT * EXCLUDE (exported_on),
    EXISTS (FROM kept_lines l WHERE l.order_id = v.order_id AND l.status = 'canceled') AS orphan_voucher
FROM voucher_usage v
