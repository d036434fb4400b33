-- Orders and GMV of each booking month as they stood at each later month end.
WITH closes AS (
    SELECT month, CAST(unnest(generate_series(month + INTERVAL 1 MONTH, TIMESTAMP '2025-07-01', INTERVAL 1 MONTH)) AS DATE) AS close
    FROM (SELECT DISTINCT CAST(date_trunc('month', booked_at) AS DATE) AS month FROM dw_orders WHERE booked_at IS NOT NULL)
), standing AS (
    SELECT c.close, CAST(date_trunc('month', o.booked_at) AS DATE) AS month, o.order_gmv_usd AS cents, o.order_status
    FROM (SELECT DISTINCT close FROM closes) AS c
    JOIN dw_orders AS o ON o.updated_at < c.close
    QUALIFY row_number() OVER (PARTITION BY c.close, o.order_id ORDER BY o.updated_at DESC) = 1
)
SELECT c.month, CAST(date_diff('month', c.month, c.close) - 1 AS INT) AS months_after, count(s.month) AS orders,
    CAST(coalesce(sum(s.cents), 0) * 0.01 AS DECIMAL(38, 2)) AS gmv,
    CAST(coalesce(sum(s.cents) FILTER (s.order_status = 'completed'), 0) * 0.01 AS DECIMAL(38, 2)) AS completed_gmv
FROM closes AS c LEFT JOIN standing AS s ON s.month = c.month AND s.close = c.close
GROUP BY c.month, c.close
