-- uses: kept_lines
SELECT ingest_seq, voucher_id, order_id, customer_id, canceled_seq
FROM voucher_usage
JOIN (SELECT order_id, min(ingest_seq) AS canceled_seq FROM kept_lines WHERE status = 'canceled' GROUP BY ALL)
    USING (order_id)
