-- Per host activation month: hosts, hosts with a show before 2025-07-01, first show under 30 days
-- after activation, median days to the first show, live-activated hosts, median days to live activation.
WITH hosts AS (
    SELECT DISTINCT user_id,
        CAST(show_host_activated_at AS DATE) AS host_date,
        CAST(live_show_host_activated_at AS DATE) AS live_date
    FROM dw_users_cs WHERE show_host_activated_at IS NOT NULL
),
first_show AS (
    SELECT creator_id, min(CAST(start_at AS DATE)) AS first_date
    FROM dw_shows
    WHERE creator_id IS NOT NULL AND start_at < TIMESTAMP '2025-07-01 00:00:00'
    GROUP BY creator_id
),
gaps AS (
    SELECT CAST(date_trunc('month', h.host_date) AS DATE) AS activation_month,
        h.user_id,
        date_diff('day', h.host_date, f.first_date) AS d,
        date_diff('day', h.host_date, h.live_date) AS l
    FROM hosts h LEFT JOIN first_show f ON f.creator_id = h.user_id
)
SELECT activation_month,
    count(user_id) AS activated_hosts,
    count(d) AS hosts_with_show,
    count(CASE WHEN d < 30 THEN d END) AS first_show_within_30_days,
    quantile_cont(d, 0.5) AS median_days_to_first_show,
    count(l) AS live_activated_hosts,
    quantile_cont(l, 0.5) AS median_days_to_live_activation
FROM gaps
GROUP BY activation_month
