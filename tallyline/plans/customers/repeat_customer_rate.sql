-- uses: counted_lines
WITH known AS (
    FROM counted_lines WHERE customer_id IS NOT NULL AND order_id IS NOT NULL
), scopes AS (
    SELECT 'all' AS scope, NULL::TEXT AS channel_id, count(*) AS customers,
        count(*) FILTER (orders > 1) AS repeat_customers
    FROM (SELECT count(DISTINCT order_id) AS orders FROM known GROUP BY customer_id)
    UNION ALL
    SELECT 'channel', channel_id, count(*), count(*) FILTER (orders > 1)
    FROM (SELECT channel_id, count(DISTINCT order_id) AS orders FROM known GROUP BY channel_id, customer_id)
    WHERE channel_id IS NOT NULL
    GROUP BY channel_id
)
SELECT *, IF(customers = 0, 0, 100 * repeat_customers / customers) AS repeat_pct FROM scopes
