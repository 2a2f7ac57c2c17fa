-- The line counters of each export day.
-- uses: flagged_rows
SELECT exported_on, count(*) AS raw_order_rows,
    count(*) FILTER (NOT is_kept) AS duplicates_dropped,
    count(*) FILTER (is_kept AND created_ts IS NULL) AS unparseable_dates,
    count(*) FILTER (is_kept AND is_blank_sku) AS blank_sku_rows,
    count(*) FILTER (is_kept AND is_ghost_sku) AS ghost_sku_rows,
    count(*) FILTER (is_kept AND is_excluded) AS excluded_rows,
    count(*) FILTER (is_kept AND is_canceled) AS canceled_rows,
    count(*) FILTER (is_kept AND is_reversal) AS reversal_rows
FROM flagged_rows
GROUP BY exported_on
