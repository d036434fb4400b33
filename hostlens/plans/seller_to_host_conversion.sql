-- New sellers per seller activation month and seller tier 90 days in, with those who
-- activated hosting on or after selling and within 90 days, and that share.
WITH sellers AS (
    SELECT user_id, min(CAST(seller_activated_at AS DATE)) AS sd
    FROM dw_users WHERE seller_activated_at IS NOT NULL GROUP BY user_id
),
hosts AS (
    SELECT user_id, min(CAST(show_host_activated_at AS DATE)) AS hd
    FROM dw_users_cs WHERE show_host_activated_at IS NOT NULL GROUP BY user_id
),
seg AS (
    SELECT DISTINCT id, user_type, user_segment_daily, start_date FROM dw_user_segments
    WHERE user_type IS NOT NULL AND user_segment_daily IS NOT NULL AND start_date IS NOT NULL
),
tier AS (
    SELECT user_id, seg_label FROM (
        SELECT s.user_id, g.user_segment_daily AS seg_label,
            row_number() OVER (PARTITION BY s.user_id ORDER BY g.start_date DESC, g.user_segment_daily DESC) AS rn
        FROM sellers s JOIN seg g ON g.id = s.user_id
        WHERE g.user_type = 'seller' AND g.start_date < s.sd + INTERVAL 90 DAY
    ) AS r WHERE rn = 1
)
SELECT CAST(date_trunc('month', s.sd) AS DATE) AS seller_activation_month,
    coalesce(t.seg_label, 'none') AS seller_tier_at_90_days,
    count(*) AS sellers,
    count(CASE WHEN date_diff('day', s.sd, h.hd) >= 0 AND date_diff('day', s.sd, h.hd) < 90 THEN 1 END)
        AS hosts_within_90_days,
    count(CASE WHEN date_diff('day', s.sd, h.hd) >= 0 AND date_diff('day', s.sd, h.hd) < 90 THEN 1 END)
        / count(*) AS conversion_rate
FROM sellers s LEFT JOIN hosts h ON h.user_id = s.user_id LEFT JOIN tier t ON t.user_id = s.user_id
GROUP BY 1, 2
