-- Per booking month and sold_type (current order versions): orders, orders per status,
-- cancelled and returned shares, and exact GMV of completed orders.
SELECT CAST(date_trunc('month', booked_at) AS DATE) AS booking_month, sold_type,
    count(*) AS orders,
    count(CASE WHEN order_status = 'completed' THEN 1 END) AS completed_orders,
    count(CASE WHEN order_status = 'cancelled' THEN 1 END) AS cancelled_orders,
    count(CASE WHEN order_status = 'returned' THEN 1 END) AS returned_orders,
    count(CASE WHEN order_status = 'pending' THEN 1 END) AS pending_orders,
    CAST(coalesce(sum(CASE WHEN order_status = 'completed' THEN coalesce(order_gmv_usd, 0) END), 0) * 0.01
        AS DECIMAL(38, 2)) AS completed_gmv,
    count(CASE WHEN order_status = 'cancelled' THEN 1 END) / count(*) AS cancel_rate,
    count(CASE WHEN order_status = 'returned' THEN 1 END) / count(*) AS return_rate
FROM ({{credited_latest_orders}}) AS k
WHERE booked_at IS NOT NULL
GROUP BY 1, 2
