-- uses: complete_monthly_trend, sales_lines
SELECT * FROM complete_monthly_trend WHERE year_month IN (SELECT year_month FROM sales_lines)
