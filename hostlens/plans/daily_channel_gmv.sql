-- Orders, items and GMV per booking date and sold_type over current order versions.
SELECT CAST(booked_at AS DATE) AS booked_date, sold_type,
    count(order_id) AS orders,
    CAST(sum(order_number_items) AS BIGINT) AS order_items,
    CAST(sum(coalesce(order_gmv_usd, 0) * 0.01) AS DECIMAL(38, 2)) AS gmv
FROM ({{credited_latest_orders}}) AS k
WHERE booked_at IS NOT NULL
GROUP BY ALL
