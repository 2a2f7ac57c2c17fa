-- uses: dashboard_payload
SELECT 'out_' || replace(section, 'kpi', 'kpi_summary') AS output_name, row_no, field, number_value,
    nullif(text_value, '') AS text_value
FROM dashboard_payload
WHERE section <> 'data_quality'
