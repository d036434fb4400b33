-- Per show: orders, GMV, distinct sellers, own-listing and community orders.
SELECT s.show_id, s.creator_id,
    count(o.order_id) AS orders,
    CAST(coalesce(sum(coalesce(o.order_gmv_usd, 0) * 0.01), 0) AS DECIMAL(38, 2)) AS gmv,
    count(DISTINCT o.seller_id) AS sellers,
    count(CASE WHEN o.seller_id = s.creator_id THEN 1 END) AS own_listing_orders,
    count(CASE WHEN o.seller_id IS NOT NULL AND o.seller_id <> s.creator_id THEN 1 END) AS community_orders
FROM dw_shows s
LEFT JOIN ({{latest_order_versions}}) AS o ON o.show_id = s.show_id
GROUP BY s.show_id, s.creator_id
