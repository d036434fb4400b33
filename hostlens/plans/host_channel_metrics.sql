-- Lifetime shows with orders, orders, items and GMV per credited host and sold_type.
SELECT credited_host_id, sold_type,
    count(DISTINCT show_id) AS shows_with_orders,
    count(order_id) AS orders,
    CAST(sum(order_number_items) AS BIGINT) AS order_items,
    CAST(sum(coalesce(order_gmv_usd, 0) * 0.01) AS DECIMAL(38, 2)) AS gmv
FROM ({{credited_latest_orders}}) AS k
WHERE credited_host_id IS NOT NULL
GROUP BY ALL
