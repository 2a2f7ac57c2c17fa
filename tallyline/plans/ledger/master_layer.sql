-- uses: clean_layer, ledger_lines, order_vouchers
SELECT c.*, category, brand, list_price::DOUBLE AS list_price,
    channel_name, commission_rate::DOUBLE AS commission_rate, is_own_store, voucher_id, is_own_store_bool,
    line_commission::DOUBLE AS line_commission, line_net_revenue::DOUBLE AS line_net_revenue,
    line_gross_profit::DOUBLE AS line_gross_profit, line_contribution_margin::DOUBLE AS line_contribution_margin
FROM clean_layer c
JOIN ledger_lines l ON l.ingest_seq = c.ingest_seq
LEFT JOIN order_vouchers v ON v.order_id = c.order_id
