-- Orders, shows with orders and GMV per credited host, month and sold_type.
SELECT credited_host_id, CAST(date_trunc('month', booked_at) AS DATE) AS month, sold_type,
    count(order_id) AS orders,
    count(DISTINCT show_id) AS shows_with_orders,
    CAST(sum(coalesce(order_gmv_usd, 0) * 0.01) AS DECIMAL(38, 2)) AS gmv
FROM ({{credited_latest_orders}}) AS k
WHERE booked_at IS NOT NULL AND credited_host_id IS NOT NULL
GROUP BY ALL
