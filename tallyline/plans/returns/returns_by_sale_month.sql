-- uses: sales_lines
WITH traced AS (
    SELECT *, (
        SELECT max(s.date) FROM sales_lines s
        WHERE s.order_id = r.order_id AND s.sku = r.sku AND s.created_ts <= r.created_ts
    ) AS sold_on
    FROM counted_lines r
    WHERE is_reversal
)
SELECT strftime(sold_on, '%Y-%m') AS sale_month, year_month AS reversal_month, count(*) AS reversal_lines,
    coalesce(-sum(quantity), 0)::BIGINT AS returned_units, coalesce(-sum(line_gmv), 0)::DOUBLE AS returned_gmv,
    avg(date - sold_on) AS mean_days
FROM traced
GROUP BY ALL
