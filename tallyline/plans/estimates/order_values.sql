-- All order values in ascending order, for each group that gets percentiles.
-- uses: sales_orders
SELECT channel_id, is_promo, list(gmv::DOUBLE ORDER BY gmv) AS ordered FROM sales_orders GROUP BY ALL
