-- Every order row credited to its show's creator, or its seller outside shows.
WITH k AS (
    SELECT o.order_id, o.seller_id, o.show_id,
           CASE WHEN o.show_id IS NOT NULL THEN s.creator_id ELSE o.seller_id END AS credited_host_id
    FROM dw_orders o LEFT JOIN dw_shows s ON s.show_id = o.show_id
)
SELECT order_id, seller_id, show_id, credited_host_id,
    CASE WHEN show_id IS NULL THEN 'platform_order'
         WHEN credited_host_id = seller_id THEN 'show_order_own_listing'
         WHEN credited_host_id <> seller_id THEN 'show_order_community_listing' END AS sold_type
FROM k
