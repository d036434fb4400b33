-- The current version of every order: its row with the greatest updated_at.
SELECT order_id, seller_id, buyer_id, show_id, booked_at, order_number_items, order_gmv_usd, order_status, updated_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn
    FROM dw_orders
) AS v
WHERE rn = 1
