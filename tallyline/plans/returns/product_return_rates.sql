-- uses: counted_lines
SELECT sku, category, coalesce(sum(quantity) FILTER (is_sale), 0)::BIGINT AS units_sold,
    coalesce(-sum(quantity) FILTER (is_reversal), 0)::BIGINT AS units_returned,
    IF(units_sold > 0, 100 * units_returned / units_sold, NULL) AS return_pct,
    coalesce(sum(line_contribution_margin) FILTER (is_sale), 0)::DOUBLE AS margin_before_returns,
    coalesce(sum(line_contribution_margin), 0)::DOUBLE AS margin_after_returns
FROM counted_lines
GROUP BY sku, category
