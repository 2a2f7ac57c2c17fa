-- uses: typed_rows
SELECT date, channel_id, count(*) AS paid_orders
FROM typed_rows
WHERE status IN ('delivered', 'returned') AND date IS NOT NULL AND channel_id IS NOT NULL
GROUP BY ALL
