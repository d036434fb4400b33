-- Milestone dates, prior-seller flag and day gaps for every user, as of 2025-07-01.
WITH cs AS (SELECT DISTINCT user_id, show_host_activated_at, live_show_host_activated_at FROM dw_users_cs),
p AS (
    SELECT u.user_id, CAST(u.joined_at AS DATE) AS j, CAST(u.seller_activated_at AS DATE) AS s,
           CAST(cs.show_host_activated_at AS DATE) AS h, CAST(cs.live_show_host_activated_at AS DATE) AS l
    FROM dw_users u LEFT JOIN cs ON cs.user_id = u.user_id
)
SELECT user_id, j AS joined_date, s AS seller_activated_date, h AS show_host_activated_date, l AS live_show_host_activated_date,
    CASE WHEN s < h THEN 'Yes' ELSE 'No' END AS is_seller_activated_prior_to_host_activation,
    CAST(date_diff('day', j, s) AS INTEGER) AS seller_activated_days_since_joined,
    CAST(date_diff('day', s, h) AS INTEGER) AS host_activated_days_since_seller_activated,
    CAST(date_diff('day', j, h) AS INTEGER) AS host_activated_days_since_joined,
    CAST(date_diff('day', h, l) AS INTEGER) AS live_show_host_activated_days_since_host_activation,
    CAST(date_diff('day', h, DATE '2025-07-01') AS INTEGER) AS days_since_host_activated
FROM p
