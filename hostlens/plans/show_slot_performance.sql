-- Per ISO weekday and hour of scheduled start (shows with a creator that started before
-- 2025-07-01): shows, shows with orders, orders (current versions), exact GMV, orders per show.
WITH per_show AS (
    SELECT show_id, count(*) AS n, sum(coalesce(order_gmv_usd, 0)) AS g
    FROM ({{latest_order_versions}}) AS o
    WHERE show_id IS NOT NULL
    GROUP BY show_id
),
started AS (
    SELECT show_id, CAST(isodow(start_at) AS INTEGER) AS start_weekday, CAST(hour(start_at) AS INTEGER) AS start_hour
    FROM dw_shows
    WHERE creator_id IS NOT NULL AND start_at < TIMESTAMP '2025-07-01 00:00:00'
)
SELECT s.start_weekday, s.start_hour,
    count(*) AS shows,
    count(p.n) AS shows_with_orders,
    coalesce(sum(p.n), 0) AS orders,
    CAST(coalesce(sum(p.g), 0) * 0.01 AS DECIMAL(38, 2)) AS gmv,
    coalesce(sum(p.n), 0) / count(*) AS orders_per_show
FROM started s LEFT JOIN per_show p ON p.show_id = s.show_id
GROUP BY 1, 2
