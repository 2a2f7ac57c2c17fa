-- uses: counted_lines
SELECT column_name, value, count(*) AS line_count, coalesce(sum(line_gmv), 0)::DOUBLE AS counted_gmv
FROM (
    SELECT 'status' AS column_name, status AS value, line_gmv FROM counted_lines
    WHERE status IS NULL OR status NOT IN ('delivered', 'returned', 'reversal')
    UNION ALL
    SELECT 'channel_id', channel_id, line_gmv FROM counted_lines ANTI JOIN channel_master USING (channel_id)
    UNION ALL
    SELECT 'promo_label', promo_label, line_gmv FROM counted_lines ANTI JOIN promo_periods ON promo_label = label
    WHERE has_label
)
GROUP BY ALL
