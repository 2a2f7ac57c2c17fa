-- Kept lines with product, channel, commission, revenue and margin.
-- uses: flagged_rows, first_products
SELECT l.*, p.category, p.brand, p.list_price, c.channel_name, c.commission_rate, c.is_own_store,
    coalesce(upper(c.is_own_store) = 'TRUE', false) AS is_own_store_bool,
    line_gmv * coalesce(c.commission_rate, 0.0) AS line_commission,
    line_gmv - line_commission AS line_net_revenue,
    line_gmv - line_cogs AS line_gross_profit,
    line_net_revenue - line_cogs AS line_contribution_margin
FROM flagged_rows l
LEFT JOIN first_products p ON p.sku = l.sku
LEFT JOIN (
    FROM channel_master QUALIFY row_number() OVER (PARTITION BY channel_id ORDER BY ingest_seq) = 1
) c ON c.channel_id = l.channel_id
WHERE is_kept
