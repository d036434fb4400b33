-- One profile row per user found in any of the three user tables.
WITH u AS (SELECT DISTINCT user_id, joined_at, seller_activated_at FROM dw_users),
cs AS (SELECT DISTINCT user_id, show_host_activated_at, live_show_host_activated_at FROM dw_users_cs),
i AS (SELECT DISTINCT user_id, username FROM dw_users_info),
ids AS (SELECT user_id FROM u UNION SELECT user_id FROM cs UNION SELECT user_id FROM i)
SELECT ids.user_id, i.username, u.joined_at, u.seller_activated_at, cs.show_host_activated_at, cs.live_show_host_activated_at,
    u.user_id IS NOT NULL AS has_users_row, cs.user_id IS NOT NULL AS has_cs_row, i.user_id IS NOT NULL AS has_info_row
FROM ids LEFT JOIN u ON u.user_id = ids.user_id LEFT JOIN cs ON cs.user_id = ids.user_id LEFT JOIN i ON i.user_id = ids.user_id
