-- The files hold the same numbers as the dashboard document.
-- uses: dashboard_payload
SELECT n.section AS report, n.row_no, l.text_value AS row_label, n.field AS measure, n.number_value AS value
FROM dashboard_payload n
LEFT JOIN (FROM dashboard_payload WHERE field IN ('year_month', 'sku', 'channel_id', 'label', 'stage')) l
    USING (section, row_no)
WHERE n.number_value IS NOT NULL AND n.section <> 'data_quality'
