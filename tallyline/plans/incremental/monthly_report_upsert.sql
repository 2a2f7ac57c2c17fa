-- However the exports are cut into batches, the stored report ends as the monthly trend.
-- uses: monthly_trend
SELECT * FROM monthly_trend
