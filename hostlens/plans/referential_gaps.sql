-- Rows whose references point at nothing, per check.
SELECT 'order_show_missing' AS check_name,
       count(*) FILTER (WHERE o.show_id IS NOT NULL AND o.show_id NOT IN (SELECT show_id FROM dw_shows)) AS row_count
FROM dw_orders o
UNION ALL
SELECT 'order_seller_unknown', count(*) FILTER (WHERE seller_id IS NOT NULL AND seller_id NOT IN (SELECT user_id FROM dw_users)) FROM dw_orders
UNION ALL
SELECT 'order_buyer_unknown', count(*) FILTER (WHERE buyer_id IS NOT NULL AND buyer_id NOT IN (SELECT user_id FROM dw_users)) FROM dw_orders
UNION ALL
SELECT 'show_creator_unknown', count(*) FILTER (WHERE creator_id IS NOT NULL AND creator_id NOT IN (SELECT user_id FROM dw_users)) FROM dw_shows
UNION ALL
SELECT 'segment_user_unknown', count(*) FILTER (WHERE id NOT IN (SELECT user_id FROM dw_users)) FROM dw_user_segments
UNION ALL
SELECT 'user_without_info', count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM dw_users_info)) FROM dw_users
