-- uses: sales_lines
WITH marked AS (
    SELECT *, cost_price IS DISTINCT
    FROM lag(cost_price) OVER (PARTITION BY sku ORDER BY created_ts, ingest_seq) AS is_new
    FROM sales_lines
    WHERE created_ts IS NOT NULL AND cost_price IS NOT NULL
), versioned AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY sku ORDER BY created_ts, ingest_seq) AS version_no FROM marked
)
SELECT sku, version_no, min(cost_price)::DOUBLE AS cost_price, min(created_ts) AS valid_from,
    lead(min(created_ts)) OVER (PARTITION BY sku ORDER BY version_no) AS valid_to, count(*) AS line_count
FROM versioned
GROUP BY sku, version_no
