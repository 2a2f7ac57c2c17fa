-- uses: sales_orders, order_vouchers
SELECT voucher_id, voucher_name, t.discount_value::DOUBLE AS discount_value, count(*) AS orders,
    sum(o.gmv)::DOUBLE AS gmv,
    sum(CASE WHEN t.discount_value < 1 THEN greatest(o.gmv, 0) * t.discount_value
        WHEN t.discount_value >= 1 THEN least(greatest(o.gmv, 0), t.discount_value) END)::DOUBLE AS spend
FROM sales_orders o
JOIN order_vouchers USING (order_id)
LEFT JOIN (FROM voucher_terms QUALIFY row_number() OVER (PARTITION BY voucher_id ORDER BY ingest_seq) = 1) t
    USING (voucher_id)
WHERE voucher_id IS NOT NULL
GROUP BY 1, 2, 3
