-- uses: counters_per_export
WITH hits AS (
    SELECT exported_on, metric, raw_order_rows AS row_count, hit_count,
        sum(hit_count) OVER earlier AS hits_before, sum(raw_order_rows) OVER earlier AS rows_before
    FROM counters_per_export
    UNPIVOT (hit_count FOR metric IN (duplicates_dropped, unparseable_dates, blank_sku_rows, ghost_sku_rows))
    WINDOW earlier AS (
        PARTITION BY metric ORDER BY exported_on RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
)
SELECT exported_on, metric, row_count, hit_count, hit_count / row_count AS hit_rate,
    hits_before / rows_before AS baseline_rate,
    coalesce(hit_count >= 5 AND hit_count * rows_before > 5 * hits_before * row_count, false) AS is_spike
FROM hits
