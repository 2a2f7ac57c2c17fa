-- uses: counted_lines
WITH daily AS (
    SELECT channel_id, date, sum(line_gmv) FILTER (is_sale) AS gmv, sum(line_contribution_margin) AS margin
    FROM counted_lines
    WHERE channel_id IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT channel_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM daily
    GROUP BY channel_id
), filled AS (
    SELECT channel_id, date, coalesce(gmv, 0) AS gmv, coalesce(margin, 0) AS margin
    FROM calendar LEFT JOIN daily USING (channel_id, date)
)
SELECT channel_id, date, gmv::DOUBLE AS gross_gmv, margin::DOUBLE AS contribution_margin,
    (sum(gmv) OVER (PARTITION BY channel_id ORDER BY date ROWS 6 PRECEDING))::DOUBLE AS gmv_7d,
    (sum(gmv) OVER (PARTITION BY channel_id ORDER BY date ROWS 27 PRECEDING))::DOUBLE AS gmv_28d,
    (sum(margin) OVER (PARTITION BY channel_id ORDER BY date ROWS 27 PRECEDING))::DOUBLE AS margin_28d,
    (sum(gmv) OVER (PARTITION BY channel_id, last_day(date) ORDER BY date))::DOUBLE AS gmv_month_to_date
FROM filled
