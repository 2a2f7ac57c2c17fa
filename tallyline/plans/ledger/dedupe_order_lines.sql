SELECT * REPLACE (cost_price::DOUBLE AS cost_price), count(*) OVER (PARTITION BY order_item_id) AS copies
FROM order_transaction
QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY ingest_seq) = 1
