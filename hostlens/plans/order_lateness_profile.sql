-- Orders per band of delay between booking and the order's first load.
WITH first_rows AS (
    SELECT order_id, booked_at, updated_at,
           row_number() OVER (PARTITION BY order_id ORDER BY updated_at) AS rn
    FROM dw_orders
),
banded AS (
    SELECT order_id,
        CASE WHEN booked_at IS NULL THEN 'no_booking_time'
             WHEN updated_at - booked_at < INTERVAL 1 HOUR THEN 'under_1h'
             WHEN updated_at - booked_at < INTERVAL 24 HOUR THEN '1h_to_1d'
             WHEN updated_at - booked_at < INTERVAL 168 HOUR THEN '1d_to_7d'
             WHEN updated_at - booked_at < INTERVAL 720 HOUR THEN '7d_to_30d'
             ELSE 'over_30d' END AS band
    FROM first_rows WHERE rn = 1
)
SELECT band, count(order_id) AS orders FROM banded GROUP BY band
