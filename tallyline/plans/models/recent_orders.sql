-- The orders that get a cancellation risk, and what became of them.
-- uses: ledger_lines
SELECT order_id, min(date) AS order_date, bool_or(is_canceled) AS was_canceled
FROM ledger_lines
WHERE order_id IS NOT NULL AND is_sale AND NOT is_excluded
GROUP BY order_id
QUALIFY max(order_date) OVER () - order_date < 90
