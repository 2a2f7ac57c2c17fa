-- DuckDB's levenshtein counts bytes, so one edit is spelt out over code points.
-- uses: ledger_lines
WITH ghosts AS (
    SELECT sku, count(*) AS line_count,
        coalesce(sum(line_gmv) FILTER (NOT is_canceled AND NOT is_excluded), 0)::DOUBLE AS lost_gmv
    FROM ledger_lines
    WHERE is_ghost_sku
    GROUP BY sku
), codes AS (
    SELECT *, translate(regexp_replace(sku, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'),
        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS code
    FROM (SELECT sku, true AS is_ghost FROM ghosts UNION SELECT sku, false FROM product_catalog)
), shortened AS (
    SELECT *, [code[:i - 1] || code[i + 1:] FOR i IN generate_series(1, length(code))] AS cuts,
        [(i, code[:i - 1] || code[i + 1:]) FOR i IN generate_series(1, length(code))] AS gaps
    FROM codes
    WHERE code <> ''
), suggestions AS (
    SELECT g.sku, c.sku AS suggested_sku, (g.code <> c.code)::INT AS edit_distance
    FROM (FROM shortened WHERE is_ghost) g
    JOIN (FROM shortened WHERE NOT is_ghost) c ON g.code IN c.cuts OR c.code IN g.cuts OR list_has_any(g.gaps, c.gaps)
    QUALIFY row_number() OVER (PARTITION BY g.sku ORDER BY edit_distance, c.sku) = 1
)
SELECT * FROM ghosts LEFT JOIN suggestions USING (sku)
