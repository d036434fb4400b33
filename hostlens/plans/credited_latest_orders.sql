-- Current order versions credited to a host, with sold_type (used by other texts).
SELECT o.*,
    CASE WHEN o.show_id IS NOT NULL THEN s.creator_id ELSE o.seller_id END AS credited_host_id,
    CASE WHEN o.show_id IS NULL THEN 'platform_order'
         WHEN (CASE WHEN o.show_id IS NOT NULL THEN s.creator_id ELSE o.seller_id END) = o.seller_id THEN 'show_order_own_listing'
         WHEN (CASE WHEN o.show_id IS NOT NULL THEN s.creator_id ELSE o.seller_id END) <> o.seller_id THEN 'show_order_community_listing' END AS sold_type
FROM ({{latest_order_versions}}) AS o LEFT JOIN dw_shows s ON s.show_id = o.show_id
