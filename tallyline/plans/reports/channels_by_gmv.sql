-- uses: channel_performance
SELECT row_number() OVER (ORDER BY gross_gmv DESC, channel_id) AS rank_no, channel_id, channel_name,
    IF(is_own_store_bool, 'OWN', 'MP') AS channel_type,
    gross_gmv, commission, net_revenue, contribution_margin, margin_pct, orders
FROM channel_performance
