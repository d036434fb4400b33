-- Every order row labelled by channel from its seller's point of view.
SELECT o.order_id, o.seller_id, o.show_id,
    CASE WHEN o.show_id IS NULL THEN 'platform_order'
         WHEN s.creator_id = o.seller_id THEN 'show_order'
         ELSE 'sold_by_other_hosts_through_st_show' END AS order_type
FROM dw_orders o LEFT JOIN dw_shows s ON s.show_id = o.show_id
