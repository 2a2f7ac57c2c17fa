-- uses: flagged_rows
SELECT year_month,
    CASE WHEN NOT is_kept THEN 'duplicate' WHEN is_canceled THEN 'canceled' WHEN is_listed THEN 'listed_customer'
        WHEN is_zero_priced THEN 'zero_priced' WHEN is_blank_sku THEN 'blank_sku' WHEN is_ghost_sku THEN 'ghost_sku'
        WHEN is_reversal THEN 'counted_reversal' ELSE 'counted_sale' END AS outcome,
    count(*) AS row_count, coalesce(sum(line_gmv), 0)::DOUBLE AS gmv
FROM flagged_rows
GROUP BY ALL
