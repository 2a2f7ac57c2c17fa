-- uses: kept_lines
SELECT order_item_id, order_id, status, count(n.order_item_id) AS notices, min(returned_at) AS first_notice_at,
    CASE WHEN ingest_seq IS NULL THEN 'unknown_line' WHEN status IS DISTINCT FROM 'returned' THEN 'not_marked_returned'
        WHEN notices = 0 THEN 'no_notice' ELSE 'matched' END AS finding
FROM (SELECT order_item_id FROM return_notices UNION SELECT order_item_id FROM kept_lines WHERE status = 'returned')
LEFT JOIN kept_lines USING (order_item_id)
LEFT JOIN return_notices n USING (order_item_id)
WHERE order_item_id IS NOT NULL
GROUP BY 1, 2, 3, ingest_seq
