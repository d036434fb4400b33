-- Per 30-day period k (-12..11) around each top host's host date: top hosts with credited
-- orders (current versions), orders, exact GMV and GMV per active host.
WITH cohort AS ({{top_host_cohort}}),
hosts AS (SELECT host_id, show_host_activated_date AS d FROM cohort WHERE show_host_activated_date IS NOT NULL),
k AS ({{credited_latest_orders}}),
hb AS (
    SELECT h.host_id,
        CAST(floor(date_diff('day', h.d, CAST(k.booked_at AS DATE)) / 30) AS INTEGER) AS b,
        count(*) AS o,
        sum(coalesce(k.order_gmv_usd, 0)) AS g
    FROM k JOIN hosts h ON k.credited_host_id = h.host_id
    WHERE k.booked_at IS NOT NULL
      AND date_diff('day', h.d, CAST(k.booked_at AS DATE)) >= -360
      AND date_diff('day', h.d, CAST(k.booked_at AS DATE)) < 360
    GROUP BY 1, 2
)
SELECT b AS period_offset,
    count(*) AS hosts_with_orders,
    sum(o) AS orders,
    CAST(sum(g) * 0.01 AS DECIMAL(38, 2)) AS gmv,
    CAST(sum(g) AS DOUBLE) * 0.01 / count(*) AS gmv_per_active_host
FROM hb
GROUP BY 1
