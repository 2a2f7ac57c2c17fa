-- Percentages in whole tenths, halves away from zero.
-- uses: conversion_funnel
WITH paired AS (
    SELECT *, IF(count > 0, count, NULL) AS entered, lead(count) OVER (ORDER BY stage_no) AS went_on
    FROM conversion_funnel
)
SELECT stage_no, stage, count,
    (2000 * went_on + sign(went_on) * entered) // (2 * entered) / 10 AS conversion_pct,
    (2000 * (entered - went_on) + sign(entered - went_on) * entered) // (2 * entered) / 10 AS drop_off_pct
FROM paired
