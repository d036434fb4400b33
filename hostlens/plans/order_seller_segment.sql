-- Current orders per seller segment in force on the booking date.
WITH c AS (
    SELECT DISTINCT id, user_type, user_segment_daily, start_date FROM dw_user_segments
    WHERE user_type = 'seller' AND user_segment_daily IS NOT NULL AND start_date IS NOT NULL
),
o AS (SELECT * FROM ({{latest_order_versions}}) AS v WHERE seller_id IS NOT NULL AND booked_at IS NOT NULL),
labelled AS (
    SELECT o.order_id, o.order_gmv_usd,
        (SELECT c.user_segment_daily FROM c WHERE c.id = o.seller_id AND c.start_date <= CAST(o.booked_at AS DATE)
         ORDER BY c.start_date DESC, c.user_segment_daily DESC LIMIT 1) AS user_segment_daily
    FROM o
)
SELECT user_segment_daily, count(order_id) AS orders, CAST(sum(coalesce(order_gmv_usd, 0) * 0.01) AS DECIMAL(38, 2)) AS gmv
FROM labelled GROUP BY ALL
