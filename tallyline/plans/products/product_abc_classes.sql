-- uses: sales_lines
WITH ranked AS (
    SELECT sku, gmv, row_number() OVER by_value AS rank_no, sum(gmv) OVER by_value AS so_far,
        sum(gmv) OVER () AS overall
    FROM (SELECT sku, sum(line_gmv) AS gmv FROM sales_lines GROUP BY sku HAVING gmv > 0)
    WINDOW by_value AS (ORDER BY gmv DESC, sku)
)
SELECT sku, gmv::DOUBLE AS gross_gmv, rank_no, so_far / overall AS cumulative_share,
    CASE WHEN 5 * (so_far - gmv) < 4 * overall THEN 'A' WHEN 20 * (so_far - gmv) < 19 * overall THEN 'B'
        ELSE 'C' END AS abc_class
FROM ranked
