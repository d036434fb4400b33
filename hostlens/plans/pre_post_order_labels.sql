-- Each top host's credited order rows within 365 days of activation, labelled.
WITH cohort AS ({{top_host_cohort}}),
k AS (
    SELECT o.order_id, o.seller_id, o.show_id, o.booked_at, o.order_gmv_usd,
           CASE WHEN o.show_id IS NOT NULL THEN s.creator_id ELSE o.seller_id END AS credited_host_id
    FROM dw_orders o LEFT JOIN dw_shows s ON s.show_id = o.show_id
)
SELECT c.host_id, k.order_id,
    CASE WHEN k.booked_at >= CAST(c.show_host_activated_date AS TIMESTAMP) THEN 'post_365_days_of_host_activation'
         ELSE 'prior_365_days_of_host_activation' END AS post_pre_host_activation,
    CASE WHEN k.show_id IS NULL THEN 'platform_order'
         WHEN k.credited_host_id = k.seller_id THEN 'show_order_own_listing'
         WHEN k.credited_host_id <> k.seller_id THEN 'show_order_community_listing' END AS sold_type,
    k.booked_at,
    CAST(k.order_gmv_usd * 0.01 AS DECIMAL(38, 2)) AS gmv
FROM cohort c JOIN k ON k.credited_host_id = c.host_id
WHERE k.booked_at >= CAST(c.show_host_activated_date - 365 AS TIMESTAMP)
  AND k.booked_at < CAST(c.show_host_activated_date + 365 AS TIMESTAMP)
