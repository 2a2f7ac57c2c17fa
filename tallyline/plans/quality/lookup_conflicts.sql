WITH records AS (
    SELECT 'product_catalog' AS table_name, sku AS key, ingest_seq, to_json(t) AS record
    FROM (SELECT * REPLACE (cost_price::TEXT AS cost_price, list_price::TEXT AS list_price) FROM product_catalog) t
    UNION ALL
    SELECT 'channel_master', channel_id, ingest_seq, to_json(t)
    FROM (SELECT * REPLACE (commission_rate::TEXT AS commission_rate) FROM channel_master) t
    UNION ALL
    SELECT 'voucher_terms', voucher_id, ingest_seq, to_json(t)
    FROM (SELECT * REPLACE (discount_value::TEXT AS discount_value) FROM voucher_terms) t
)
SELECT table_name, key, column_name, count(*) AS row_count,
    first(record ->> column_name ORDER BY ingest_seq) AS used_value,
    last(record ->> column_name ORDER BY ingest_seq) AS latest_value
FROM (SELECT *, unnest(json_keys(record)) AS column_name FROM records)
WHERE key IS NOT NULL AND column_name <> 'ingest_seq'
GROUP BY 1, 2, 3
HAVING count(DISTINCT [record ->> column_name]) > 1
