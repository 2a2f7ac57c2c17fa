-- uses: reversal_matching
SELECT order_id, sku, returned_units - reversed_units AS open_units, open_gmv, first_seen_on
FROM reversal_matching
JOIN (
    SELECT order_id, sku, min(exported_on) AS first_seen_on FROM kept_lines WHERE status = 'returned' GROUP BY ALL
) USING (order_id, sku)
WHERE finding = 'under_reversed'
