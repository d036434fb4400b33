-- Hosts of each activation month with a show k calendar months later (before 2025-07-01).
WITH hosts AS (
    SELECT DISTINCT user_id, CAST(date_trunc('month', show_host_activated_at) AS DATE) AS activation_month
    FROM dw_users_cs WHERE show_host_activated_at IS NOT NULL
),
sizes AS (SELECT activation_month, count(*) AS cohort_hosts FROM hosts GROUP BY 1),
active AS (
    SELECT DISTINCT h.user_id, h.activation_month,
        CAST((year(s.start_at) - year(h.activation_month)) * 12 + (month(s.start_at) - month(h.activation_month)) AS INTEGER) AS months_since
    FROM hosts h JOIN dw_shows s ON s.creator_id = h.user_id
    WHERE s.start_at < TIMESTAMP '2025-07-01 00:00:00'
)
SELECT a.activation_month, a.months_since, count(*) AS active_hosts, z.cohort_hosts
FROM active a JOIN sizes z ON z.activation_month = a.activation_month
WHERE a.months_since >= 0
GROUP BY a.activation_month, a.months_since, z.cohort_hosts
