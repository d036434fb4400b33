-- Kaplan-Meier share of hosts who reached a top tier by day, per prior-seller flag.
WITH hosts AS (
    SELECT h.user_id, h.hosted, t.first_reached_date AS top,
        CASE WHEN CAST(u.seller_activated_at AS DATE) < h.hosted THEN 'Yes' ELSE 'No' END AS flag
    FROM (SELECT DISTINCT user_id, CAST(show_host_activated_at AS DATE) AS hosted FROM dw_users_cs) AS h
    LEFT JOIN ({{first_tier_reached}}) AS t ON t.id = h.user_id
    LEFT JOIN dw_users AS u ON u.user_id = h.user_id
    WHERE h.hosted < DATE '2025-07-01' AND (t.id IS NULL OR t.first_reached_date IS NOT NULL)
), times AS (
    SELECT flag, coalesce(top <= DATE '2025-07-01', false) AS reached,
        greatest(0, CASE WHEN top <= DATE '2025-07-01' THEN top - hosted ELSE DATE '2025-07-01' - hosted END) AS day
    FROM hosts
), days AS (
    SELECT d.flag, d.day, d.reached, (SELECT count(*) FROM times AS t WHERE t.flag = d.flag AND t.day >= d.day) AS at_risk
    FROM (SELECT flag, day, count(*) AS reached FROM times WHERE reached GROUP BY flag, day) AS d
)
SELECT flag AS is_seller_activated_prior_to_host_activation, day, at_risk, reached,
    1 - (SELECT product(1 - e.reached / e.at_risk) FROM days AS e WHERE e.flag = days.flag AND e.day <= days.day) AS share_reached
FROM days
