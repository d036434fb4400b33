-- Per top host, period (365 days before / after midnight of the host date)
-- and sold_type: distinct shows, order rows, items and exact GMV of orders
-- credited to the host (show creator, or seller outside shows).
WITH cohort AS ({{top_host_cohort}}),
credited AS (
    SELECT o.order_id, o.seller_id, o.show_id, o.booked_at, o.order_number_items, o.order_gmv_usd,
           CASE WHEN o.show_id IS NOT NULL THEN s.creator_id ELSE o.seller_id END AS credited_host_id
    FROM dw_orders o LEFT JOIN dw_shows s ON s.show_id = o.show_id
),
labelled AS (
    SELECT c.*,
        CASE WHEN k.booked_at >= CAST(c.show_host_activated_date AS TIMESTAMP)
                  AND k.booked_at < CAST(c.show_host_activated_date + 365 AS TIMESTAMP)
             THEN 'post_365_days_of_host_activation'
             WHEN k.booked_at >= CAST(c.show_host_activated_date - 365 AS TIMESTAMP)
                  AND k.booked_at < CAST(c.show_host_activated_date AS TIMESTAMP)
             THEN 'prior_365_days_of_host_activation' END AS post_pre_host_activation,
        CASE WHEN k.show_id IS NULL THEN 'platform_order'
             WHEN k.credited_host_id = k.seller_id THEN 'show_order_own_listing'
             WHEN k.credited_host_id <> k.seller_id THEN 'show_order_community_listing' END AS sold_type,
        k.order_id AS k_order_id, k.show_id AS k_show_id, k.order_number_items AS k_items, k.order_gmv_usd AS k_gmv
    FROM cohort c JOIN credited k ON k.credited_host_id = c.host_id
)
SELECT
    host_id, username, joined_date, seller_activated_date, show_host_activated_date,
    live_show_host_activated_date, last_show_hosted_date, first_time_they_reached_seg_4_or_5,
    is_seller_activated_prior_to_host_activation, seller_activated_days_since_joined,
    host_activated_days_since_seller_activated, host_activated_days_since_joined,
    first_reached_seg_4or_5_since_host_activated, live_show_host_activated_days_since_host_activation,
    days_since_host_activated, days_since_last_show_hosted,
    post_pre_host_activation, sold_type,
    count(DISTINCT k_show_id) AS overall_shows_with_orders,
    count(k_order_id) AS over_all_orders,
    CAST(sum(k_items) AS BIGINT) AS over_all_order_items,
    CAST(sum(coalesce(k_gmv * 0.01, 0)) AS DECIMAL(38, 2)) AS over_all_gmv
FROM labelled
WHERE post_pre_host_activation IS NOT NULL
GROUP BY ALL
