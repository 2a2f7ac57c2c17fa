-- uses: counted_lines
WITH sides AS (
    SELECT sku, coalesce(sum(line_gmv) FILTER (is_own_store_bool), 0)::DOUBLE AS own_gmv,
        coalesce(sum(line_gmv) FILTER (NOT is_own_store_bool), 0)::DOUBLE AS marketplace_gmv,
        coalesce(sum(line_contribution_margin) FILTER (is_own_store_bool), 0)::DOUBLE AS own_margin,
        coalesce(sum(line_contribution_margin) FILTER (NOT is_own_store_bool), 0)::DOUBLE AS marketplace_margin,
        IF(own_gmv > 0 AND marketplace_gmv > 0,
            100 * own_margin / own_gmv - 100 * marketplace_margin / marketplace_gmv, NULL) AS gap
    FROM counted_lines
    WHERE channel_name IS NOT NULL
    GROUP BY sku
)
SELECT * EXCLUDE (gap), half_even(gap, 1, 1) AS gap_points FROM sides
