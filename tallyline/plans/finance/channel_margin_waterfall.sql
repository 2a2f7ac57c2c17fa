-- uses: counted_lines
WITH steps AS (
    SELECT channel_id, unnest([1, 2, 3, 4, 5]) AS step_no,
        unnest(['gross_sales', 'reversals', 'commission', 'cost_of_goods', 'uncosted_revenue']) AS step,
        coalesce(unnest([
            sum(line_gmv::DECIMAL(38,10)) FILTER (is_sale), sum(line_gmv::DECIMAL(38,10)) FILTER (is_reversal),
            -sum(line_commission), -sum(line_cogs::DECIMAL(38,10)), -sum(line_net_revenue) FILTER (line_cogs IS NULL)
        ]), 0) AS moved
    FROM counted_lines
    GROUP BY channel_id
)
SELECT channel_id, step_no, step, moved::DOUBLE AS amount,
    (sum(moved) OVER (PARTITION BY channel_id ORDER BY step_no))::DOUBLE AS balance
FROM steps
