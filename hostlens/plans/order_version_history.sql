-- Orders with two or more distinct rows: versions, first and last status.
WITH v AS (SELECT DISTINCT order_id, updated_at, order_status FROM dw_orders)
SELECT
    order_id,
    count(*) AS versions,
    arg_min(order_status, updated_at) AS first_status,
    arg_max(order_status, updated_at) AS last_status,
    min(updated_at) AS first_updated_at,
    max(updated_at) AS last_updated_at
FROM v
GROUP BY order_id
HAVING count(*) >= 2
