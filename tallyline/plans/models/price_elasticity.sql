-- uses: sales_lines
WITH points AS (
    SELECT category, ln(unit_price_num::DOUBLE / list_price::DOUBLE) AS x, ln(quantity) AS y
    FROM sales_lines
    WHERE category IS NOT NULL AND quantity > 0 AND unit_price_num > 0 AND list_price > 0
)
SELECT category, count(*) AS line_count,
    IF(min(x) < max(x), regr_slope(y, x), NULL) AS elasticity,
    IF(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept,
    IF(min(x) < max(x) AND min(y) < max(y), regr_r2(y, x), NULL) AS r_squared
FROM points
GROUP BY category
