-- The products that get a predicted category: those without one, and every fifth of the others.
-- uses: first_products
SELECT sku, item_name, category AS known_category
FROM first_products
WHERE sku IS NOT NULL AND regexp_matches(item_name, '[^\t-\r\x85\pZ]')
QUALIFY category IS NULL OR row_number() OVER (PARTITION BY category IS NULL ORDER BY sku) % 5 = 0
