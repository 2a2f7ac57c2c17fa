-- uses: sales_lines
WITH sold AS (
    SELECT date_trunc('month', date) AS month, sku, coalesce(sum(line_gmv), 0) AS gmv,
        coalesce(sum(quantity), 0) AS units
    FROM sales_lines
    WHERE date IS NOT NULL
    GROUP BY ALL
), paired AS (
    SELECT month, coalesce(c.gmv, 0) AS gmv, coalesce(p.gmv, 0) AS gmv_before, c.units, p.units AS units_before,
        coalesce(c.units > 0 AND p.units > 0, false) AS continues
    FROM sold c FULL JOIN (SELECT * REPLACE (month + INTERVAL 1 MONTH AS month) FROM sold) p USING (month, sku)
)
SELECT strftime(month, '%Y-%m') AS year_month, sum(gmv)::DOUBLE AS gross_gmv, sum(gmv_before)::DOUBLE AS previous_gmv,
    coalesce(fsum((units - units_before) * (gmv_before / units_before)) FILTER (continues), 0) AS volume_effect,
    coalesce(fsum((gmv / units - gmv_before / units_before) * units) FILTER (continues), 0) AS price_effect,
    coalesce(sum(gmv - gmv_before) FILTER (NOT continues), 0)::DOUBLE AS assortment_effect
FROM paired
WHERE month IN (SELECT month FROM sold) AND month > (SELECT min(month) FROM sold)
GROUP BY month
