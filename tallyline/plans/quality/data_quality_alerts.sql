-- uses: data_quality_summary
SELECT list_position(['raw_order_rows', 'duplicates_dropped', 'blank_sku_rows', 'ghost_sku_rows',
        'canceled_rows', 'reversal_rows', 'excluded_rows', 'orphan_vouchers'], metric) AS row_no,
    metric, count,
    count > 0 AND metric IN ('duplicates_dropped', 'blank_sku_rows', 'ghost_sku_rows', 'orphan_vouchers') AS alert
FROM (UNPIVOT data_quality_summary ON COLUMNS(*) INTO NAME metric VALUE count)
WHERE metric <> 'unparseable_dates'
