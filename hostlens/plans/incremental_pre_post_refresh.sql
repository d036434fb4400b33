-- After the refresh the stored table holds the before/after measures over all order rows.
SELECT host_id, post_pre_host_activation, sold_type,
    overall_shows_with_orders, over_all_orders, over_all_order_items, over_all_gmv
FROM ({{pre_post_metrics}}) AS p
