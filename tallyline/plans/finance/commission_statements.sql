-- uses: counted_lines
SELECT channel_id, year_month, min(commission_rate)::DOUBLE AS commission_rate, count(*) AS line_count,
    coalesce(sum(line_gmv) FILTER (is_sale), 0)::DOUBLE AS sales_gmv,
    coalesce(sum(line_gmv) FILTER (is_reversal), 0)::DOUBLE AS reversal_gmv,
    coalesce(sum(line_commission) FILTER (is_sale), 0)::DOUBLE AS commission_charged,
    coalesce(sum(line_commission) FILTER (is_reversal), 0)::DOUBLE AS commission_refunded,
    coalesce(sum(line_net_revenue), 0)::DOUBLE AS payout
FROM counted_lines
GROUP BY ALL
