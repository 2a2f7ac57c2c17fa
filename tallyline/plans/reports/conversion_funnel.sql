-- uses: counted_lines
WITH totals AS (SELECT coalesce(sum(COLUMNS(* EXCLUDE (date, channel_id))), 0)::BIGINT FROM traffic_funnel)
SELECT unnest([1, 2, 3, 4]) AS stage_no, unnest(['Visitors', 'Product Views', 'Add to Cart', 'Orders (Paid)']) AS stage,
    unnest([visits, seen, carts, IF(paid = 0, (SELECT count(DISTINCT order_id) FROM counted_lines), paid)]) AS count
FROM totals t (visits, seen, carts, paid)
