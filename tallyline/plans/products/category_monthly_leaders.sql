-- uses: sales_lines
WITH ranked AS (
    SELECT year_month, category, sku, date_trunc('month', min(date)) AS month,
        coalesce(sum(line_contribution_margin), 0) AS margin,
        row_number() OVER (PARTITION BY year_month, category ORDER BY margin DESC, sku) AS rank_no
    FROM sales_lines
    WHERE year_month IS NOT NULL AND category IS NOT NULL
    GROUP BY year_month, category, sku
)
SELECT r.year_month, r.category, r.rank_no, r.sku, r.margin::DOUBLE AS contribution_margin,
    p.rank_no AS previous_rank_no
FROM ranked r LEFT JOIN ranked p ON p.sku = r.sku AND p.month = r.month - INTERVAL 1 MONTH
WHERE r.rank_no <= 3
