-- Per top host with a host date and window N (30, 90, 180, 365 days):
-- credited orders and GMV in [A-N, A) and [A, A+N), A = midnight of the host date.
WITH cohort AS ({{top_host_cohort}}),
hosts AS (SELECT host_id, CAST(show_host_activated_date AS TIMESTAMP) AS a, show_host_activated_date AS d
          FROM cohort WHERE show_host_activated_date IS NOT NULL),
windows AS (SELECT * FROM (VALUES (30), (90), (180), (365)) AS t(n)),
k AS ({{credited_latest_orders}})
SELECT h.host_id, CAST(w.n AS INTEGER) AS window_days,
    count(CASE WHEN k.booked_at >= CAST(h.d - w.n AS TIMESTAMP) AND k.booked_at < h.a THEN k.order_id END) AS orders_prior,
    CAST(coalesce(sum(CASE WHEN k.booked_at >= CAST(h.d - w.n AS TIMESTAMP) AND k.booked_at < h.a THEN coalesce(k.order_gmv_usd, 0) * 0.01 END), 0) AS DECIMAL(38, 2)) AS gmv_prior,
    count(CASE WHEN k.booked_at >= h.a AND k.booked_at < CAST(h.d + w.n AS TIMESTAMP) THEN k.order_id END) AS orders_post,
    CAST(coalesce(sum(CASE WHEN k.booked_at >= h.a AND k.booked_at < CAST(h.d + w.n AS TIMESTAMP) THEN coalesce(k.order_gmv_usd, 0) * 0.01 END), 0) AS DECIMAL(38, 2)) AS gmv_post
FROM hosts h CROSS JOIN windows w
LEFT JOIN k ON k.credited_host_id = h.host_id
GROUP BY h.host_id, w.n
