-- Per seller: hosts who sold its goods in their shows, and those orders and GMV.
SELECT seller_id,
    count(DISTINCT credited_host_id) AS hosts,
    count(order_id) AS orders,
    CAST(sum(coalesce(order_gmv_usd, 0) * 0.01) AS DECIMAL(38, 2)) AS gmv
FROM ({{credited_latest_orders}}) AS k
WHERE sold_type = 'show_order_community_listing'
GROUP BY seller_id
