-- Percentages in whole tenths, halves away from zero.
WITH stages AS (
    SELECT channel_id, unnest([1, 2, 3, 4]) AS stage_no,
        unnest(['Visitors', 'Product Views', 'Add to Cart', 'Orders (Paid)']) AS stage,
        coalesce(unnest([sum(visitors), sum(views), sum(add_to_cart), sum(paid_orders)]), 0)::BIGINT AS count
    FROM traffic_funnel
    GROUP BY channel_id
), paired AS (
    SELECT *, IF(count > 0, count, NULL) AS entered,
        lead(count) OVER (PARTITION BY channel_id ORDER BY stage_no) AS went_on
    FROM stages
)
SELECT channel_id, stage_no, stage, count,
    (2000 * went_on + sign(went_on) * entered) // (2 * entered) / 10 AS conversion_pct,
    (2000 * (entered - went_on) + sign(entered - went_on) * entered) // (2 * entered) / 10 AS drop_off_pct
FROM paired
