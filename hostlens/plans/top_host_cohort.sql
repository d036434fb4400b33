-- Lifecycle profile of every top host as of 2025-07-01: users with a
-- 'show_host' segment row in tier 4 or 5, their milestone dates, last show
-- date, first top-tier date, prior-seller flag and signed day gaps.
WITH top_tier AS (
    SELECT id AS host_id, min(start_date) AS first_time_they_reached_seg_4_or_5
    FROM dw_user_segments
    WHERE user_type = 'show_host'
      AND user_segment_daily IN ('Segment 4: $25k to $200k', 'Segment 5: >=$200k')
    GROUP BY id
),
hosting AS (
    SELECT DISTINCT user_id, show_host_activated_at, live_show_host_activated_at FROM dw_users_cs
),
last_show AS (
    SELECT creator_id, max(CAST(start_at AS DATE)) AS last_show_hosted_date
    FROM dw_shows WHERE creator_id IS NOT NULL GROUP BY creator_id
),
profile AS (
    SELECT
        t.host_id,
        i.username,
        CAST(u.joined_at AS DATE) AS joined_date,
        CAST(u.seller_activated_at AS DATE) AS seller_activated_date,
        CAST(h.show_host_activated_at AS DATE) AS show_host_activated_date,
        CAST(h.live_show_host_activated_at AS DATE) AS live_show_host_activated_date,
        l.last_show_hosted_date,
        t.first_time_they_reached_seg_4_or_5
    FROM top_tier t
    LEFT JOIN dw_users u ON u.user_id = t.host_id
    LEFT JOIN hosting h ON h.user_id = t.host_id
    LEFT JOIN dw_users_info i ON i.user_id = t.host_id
    LEFT JOIN last_show l ON l.creator_id = t.host_id
)
SELECT
    host_id,
    username,
    joined_date,
    seller_activated_date,
    show_host_activated_date,
    live_show_host_activated_date,
    last_show_hosted_date,
    first_time_they_reached_seg_4_or_5,
    CASE WHEN seller_activated_date < show_host_activated_date THEN 'Yes' ELSE 'No' END
        AS is_seller_activated_prior_to_host_activation,
    CAST(date_diff('day', joined_date, seller_activated_date) AS INTEGER) AS seller_activated_days_since_joined,
    CAST(date_diff('day', seller_activated_date, show_host_activated_date) AS INTEGER) AS host_activated_days_since_seller_activated,
    CAST(date_diff('day', joined_date, show_host_activated_date) AS INTEGER) AS host_activated_days_since_joined,
    CAST(date_diff('day', show_host_activated_date, first_time_they_reached_seg_4_or_5) AS INTEGER) AS first_reached_seg_4or_5_since_host_activated,
    CAST(date_diff('day', show_host_activated_date, live_show_host_activated_date) AS INTEGER) AS live_show_host_activated_days_since_host_activation,
    CAST(date_diff('day', show_host_activated_date, DATE '2025-07-01') AS INTEGER) AS days_since_host_activated,
    CAST(date_diff('day', last_show_hosted_date, DATE '2025-07-01') AS INTEGER) AS days_since_last_show_hosted
FROM profile
