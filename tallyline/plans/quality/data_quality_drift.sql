-- uses: counters_per_export, kept_lines
WITH orphans AS (
    SELECT greatest(v.exported_on, min(l.exported_on)) AS known_on
    FROM voucher_usage v JOIN kept_lines l ON l.order_id = v.order_id AND l.status = 'canceled'
    GROUP BY v.ingest_seq, v.exported_on
), runs AS (
    SELECT exported_on AS run_date, c.* EXCLUDE (exported_on),
        (SELECT count(*) FROM orphans WHERE known_on = d.exported_on) AS orphan_vouchers
    FROM (SELECT exported_on FROM order_transaction UNION SELECT exported_on FROM voucher_usage) d
    LEFT JOIN counters_per_export c USING (exported_on)
), counted AS (
    SELECT run_date, metric, coalesce(sum(added) OVER (PARTITION BY metric ORDER BY run_date), 0)::BIGINT AS count
    FROM runs UNPIVOT INCLUDE NULLS (added FOR metric IN (COLUMNS(* EXCLUDE (run_date))))
)
SELECT *, count - lag(count) OVER (PARTITION BY metric ORDER BY run_date) AS change FROM counted
