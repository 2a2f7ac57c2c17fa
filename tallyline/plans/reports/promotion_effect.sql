-- uses: sales_orders
SELECT IF(is_promo, 'Promotion', 'No Promotion') AS label, count(*) AS orders, half_even(sum(o.gmv), 1, 2) AS gmv,
    sum(units)::BIGINT AS units, half_even(sum(o.gmv), count(*), 2) AS aov
FROM sales_orders o
GROUP BY is_promo
