-- uses: sales_orders
SELECT * EXCLUDE (is_promo, margin) REPLACE (gmv::DOUBLE AS gmv) FROM sales_orders
