-- Every raw order row with the business-rule flags.
-- uses: typed_rows
WITH checked AS (
    SELECT *,
        NOT coalesce(regexp_matches(sku, '[^\t-\r\x85\pZ]'), false) AS is_blank_sku,
        EXISTS (FROM product_catalog c WHERE c.sku = t.sku) AS in_catalog,
        EXISTS (FROM exclusion_list e WHERE e.customer_id = t.customer_id) AS is_listed,
        coalesce(unit_price_num = 0 AND quantity > 0, false) AS is_zero_priced,
        status IS NOT DISTINCT FROM 'canceled' AS is_canceled,
        status IS NOT DISTINCT FROM 'reversal' AS is_reversal
    FROM typed_rows t
)
SELECT *,
    NOT is_blank_sku AND NOT in_catalog AS is_ghost_sku,
    is_listed OR is_zero_priced AS is_excluded,
    NOT is_reversal AS is_sale,
    in_catalog AND NOT (is_blank_sku OR is_canceled OR is_listed OR is_zero_priced) AS is_counted
FROM checked
