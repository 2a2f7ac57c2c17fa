-- uses: sales_lines
SELECT brand, channel_id, has_label AS is_promo, count(*) AS line_count,
    sum(list_price * quantity)::DOUBLE AS list_value,
    sum(list_price * quantity - line_gmv)::DOUBLE AS discount_amount,
    100 * discount_amount / list_value AS discount_pct,
    median(unit_price_num::DOUBLE / list_price::DOUBLE) AS median_price_ratio
FROM sales_lines
WHERE quantity > 0 AND unit_price_num > 0 AND list_price > 0
GROUP BY 1, 2, 3
