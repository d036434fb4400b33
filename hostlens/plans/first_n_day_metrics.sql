-- Per activated host and horizon (30, 365 days): credited orders booked
-- before midnight of the host date plus the horizon, with no lower bound.
WITH hosts AS (
    SELECT DISTINCT user_id AS host_id, CAST(show_host_activated_at AS DATE) AS a
    FROM dw_users_cs WHERE show_host_activated_at IS NOT NULL
),
horizons AS (SELECT * FROM (VALUES (30), (365)) AS t(horizon_days)),
k AS ({{credited_latest_orders}})
SELECT h.host_id, CAST(z.horizon_days AS INTEGER) AS horizon_days,
    count(DISTINCT k.show_id) AS shows_with_orders,
    count(k.order_id) AS orders,
    CAST(sum(k.order_number_items) AS BIGINT) AS order_items,
    CAST(sum(CASE WHEN k.order_id IS NOT NULL THEN coalesce(k.order_gmv_usd, 0) * 0.01 END) AS DECIMAL(38, 2)) AS gmv
FROM hosts h CROSS JOIN horizons z
LEFT JOIN k ON k.credited_host_id = h.host_id AND k.booked_at < CAST(h.a + z.horizon_days AS TIMESTAMP)
GROUP BY h.host_id, z.horizon_days
