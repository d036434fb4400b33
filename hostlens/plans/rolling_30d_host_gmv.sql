-- Per credited host and day with an order: orders and GMV over days D-29..D.
WITH daily AS (
    SELECT credited_host_id, CAST(booked_at AS DATE) AS day, count(order_id) AS n,
           sum(coalesce(order_gmv_usd, 0) * 0.01) AS g
    FROM ({{credited_latest_orders}}) AS k
    WHERE booked_at IS NOT NULL AND credited_host_id IS NOT NULL
    GROUP BY ALL
)
SELECT a.credited_host_id, a.day,
    CAST(sum(b.n) AS BIGINT) AS orders_30d,
    CAST(sum(b.g) AS DECIMAL(38, 2)) AS gmv_30d
FROM daily a JOIN daily b
  ON b.credited_host_id = a.credited_host_id AND b.day BETWEEN a.day - 29 AND a.day
GROUP BY a.credited_host_id, a.day
