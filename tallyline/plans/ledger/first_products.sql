-- The first catalog entry of each SKU.
SELECT * FROM product_catalog QUALIFY row_number() OVER (PARTITION BY sku ORDER BY ingest_seq) = 1
