-- Distinct users reaching each lifecycle stage, each stage counted on its own.
SELECT 'joined' AS stage, count(DISTINCT user_id) AS users FROM dw_users
UNION ALL SELECT 'seller_activated', count(DISTINCT user_id) FROM dw_users WHERE seller_activated_at IS NOT NULL
UNION ALL SELECT 'host_activated', count(DISTINCT user_id) FROM dw_users_cs WHERE show_host_activated_at IS NOT NULL
UNION ALL SELECT 'live_host_activated', count(DISTINCT user_id) FROM dw_users_cs WHERE live_show_host_activated_at IS NOT NULL
UNION ALL SELECT 'top_host', count(DISTINCT id) FROM dw_user_segments
    WHERE user_type = 'show_host' AND user_segment_daily IN ('Segment 4: $25k to $200k', 'Segment 5: >=$200k')
