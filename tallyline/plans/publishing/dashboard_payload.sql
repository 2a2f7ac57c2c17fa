-- uses: kpi_summary, monthly_trend, product_performance, channel_performance
-- uses: promotion_effect, conversion_funnel, data_quality_summary
WITH records AS (
    SELECT 'kpi' AS section, 1::BIGINT AS row_no, to_json(r) AS record FROM kpi_summary r
    UNION ALL SELECT 'monthly', row_number() OVER (ORDER BY year_month), to_json(r) FROM monthly_trend r
    UNION ALL SELECT 'product', rank_no, to_json(r) FROM product_performance r
    UNION ALL SELECT 'channel', row_number() OVER (ORDER BY channel_id), to_json(r) FROM channel_performance r
    UNION ALL SELECT 'promotion', row_number() OVER (ORDER BY label), to_json(r) FROM promotion_effect r
    UNION ALL SELECT 'funnel', stage_no, to_json(r) FROM conversion_funnel r
    UNION ALL SELECT 'data_quality', 1, to_json(r) FROM data_quality_summary r
), scalars AS (
    SELECT *, record ->> field AS content, json_type(record -> field) IN ('VARCHAR', 'BOOLEAN') AS is_text
    FROM (SELECT *, unnest(json_keys(record)) AS field FROM records)
    WHERE field NOT IN ('rank_no', 'stage_no')
)
SELECT section, row_no, field, IF(is_text, NULL, content)::DOUBLE AS number_value,
    IF(is_text, content, NULL) AS text_value
FROM scalars
