-- Cumulative GMV of all top hosts by day offset 0..364 since activation.
WITH cohort AS ({{top_host_cohort}}),
hosts AS (SELECT host_id, show_host_activated_date AS d FROM cohort WHERE show_host_activated_date IS NOT NULL),
offsets AS (SELECT CAST(range AS INTEGER) AS day_offset FROM range(365)),
k AS ({{credited_latest_orders}}),
per_day AS (
    SELECT CAST(date_diff('day', h.d, CAST(k.booked_at AS DATE)) AS INTEGER) AS day_offset,
           sum(coalesce(k.order_gmv_usd, 0) * 0.01) AS g
    FROM hosts h JOIN k ON k.credited_host_id = h.host_id
    WHERE k.booked_at >= CAST(h.d AS TIMESTAMP) AND k.booked_at < CAST(h.d + 365 AS TIMESTAMP)
    GROUP BY 1
)
SELECT o.day_offset,
    (SELECT count(*) FROM hosts) AS hosts,
    CAST(sum(coalesce(p.g, 0)) OVER (ORDER BY o.day_offset) AS DECIMAL(38, 2)) AS cumulative_gmv
FROM offsets o LEFT JOIN per_day p ON p.day_offset = o.day_offset
