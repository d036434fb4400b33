-- Users whose lifecycle timestamps are out of their natural order.
WITH u AS (SELECT DISTINCT user_id, joined_at, seller_activated_at FROM dw_users),
cs AS (SELECT DISTINCT user_id, show_host_activated_at, live_show_host_activated_at FROM dw_users_cs),
m AS (SELECT coalesce(u.user_id, cs.user_id) AS user_id, joined_at, seller_activated_at, show_host_activated_at, live_show_host_activated_at
      FROM u FULL JOIN cs ON cs.user_id = u.user_id)
SELECT user_id, 'seller_before_join' AS anomaly FROM m WHERE seller_activated_at < joined_at
UNION ALL SELECT user_id, 'host_before_join' FROM m WHERE show_host_activated_at < joined_at
UNION ALL SELECT user_id, 'live_before_host' FROM m WHERE live_show_host_activated_at < show_host_activated_at
UNION ALL SELECT user_id, 'host_before_launch' FROM m WHERE show_host_activated_at < TIMESTAMP '2022-09-22 00:00:00'
