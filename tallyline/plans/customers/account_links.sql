-- Every redeemer with every other account on the lines of the redeemed order.
-- uses: kept_lines
SELECT DISTINCT v.customer_id AS redeemer, l.customer_id AS buyer
FROM voucher_usage v JOIN kept_lines l USING (order_id)
WHERE v.customer_id <> l.customer_id
