-- For top hosts who did not sell before hosting: order rows credited to the
-- host by sold_type, with join-era, ramp and recency labels, lifetime and in
-- the first 30 and 365 days after the host date (no lower bound).
WITH cohort AS ({{top_host_cohort}}),
k AS (
    SELECT o.order_id, o.seller_id, o.show_id, o.booked_at, o.order_number_items, o.order_gmv_usd,
           CASE WHEN o.show_id IS NOT NULL THEN s.creator_id ELSE o.seller_id END AS credited_host_id
    FROM dw_orders o LEFT JOIN dw_shows s ON s.show_id = o.show_id
)
SELECT
    c.host_id, c.username, c.joined_date, c.seller_activated_date, c.show_host_activated_date,
    c.live_show_host_activated_date, c.last_show_hosted_date, c.first_time_they_reached_seg_4_or_5,
    c.is_seller_activated_prior_to_host_activation, c.seller_activated_days_since_joined,
    c.host_activated_days_since_seller_activated, c.host_activated_days_since_joined,
    c.first_reached_seg_4or_5_since_host_activated, c.live_show_host_activated_days_since_host_activation,
    c.days_since_host_activated, c.days_since_last_show_hosted,
    CASE WHEN c.joined_date < DATE '2022-09-22' THEN 'yes' ELSE 'no' END AS is_joined_before_shows_introduced,
    CASE WHEN c.first_reached_seg_4or_5_since_host_activated <= 10 THEN 'within_10_days'
         WHEN c.first_reached_seg_4or_5_since_host_activated <= 30 THEN 'within_10_to_30_days'
         WHEN c.first_reached_seg_4or_5_since_host_activated <= 90 THEN 'within__30_to_90_days'
         WHEN c.first_reached_seg_4or_5_since_host_activated <= 120 THEN 'within__90_to_120_days'
         WHEN c.first_reached_seg_4or_5_since_host_activated <= 364 THEN 'within__120_to_365_days'
         WHEN c.first_reached_seg_4or_5_since_host_activated <= 499 THEN 'within__365_to_500_days'
         ELSE 'more_than_500_days' END AS first_to_become_a_top_host_after_host_activation,
    CASE WHEN c.days_since_last_show_hosted > 365 THEN 'More than 12 months since last show hosted'
         WHEN c.days_since_last_show_hosted > 120 THEN 'More than 6 to 12 months since last show hosted'
         WHEN c.days_since_last_show_hosted > 30 THEN 'More than 1 to 6 months since  last show hosted'
         ELSE 'active_host' END AS months_since_host_have_done_their_last_show,
    CASE WHEN k.show_id IS NULL THEN 'platform_order'
         WHEN k.credited_host_id = k.seller_id THEN 'show_order_own_listing'
         WHEN k.credited_host_id <> k.seller_id THEN 'show_order_community_listing' END AS sold_type,
    count(DISTINCT k.show_id) AS overall_shows_with_orders,
    count(k.order_id) AS over_all_orders,
    CAST(sum(k.order_number_items) AS BIGINT) AS over_all_order_items,
    CAST(sum(coalesce(k.order_gmv_usd * 0.01, 0)) AS DECIMAL(38, 2)) AS over_all_gmv,
    count(DISTINCT CASE WHEN k.booked_at < CAST(c.show_host_activated_date + 30 AS TIMESTAMP) THEN k.show_id END)
        AS shows_with_orders_in_first_30_days_of_host_activation,
    count(CASE WHEN k.booked_at < CAST(c.show_host_activated_date + 30 AS TIMESTAMP) THEN k.order_id END)
        AS orders_in_first_30_days_of_host_activation,
    CAST(sum(CASE WHEN k.booked_at < CAST(c.show_host_activated_date + 30 AS TIMESTAMP) THEN k.order_number_items END) AS BIGINT)
        AS order_items_in_first_30_days_of_host_activation,
    CAST(sum(CASE WHEN k.booked_at < CAST(c.show_host_activated_date + 30 AS TIMESTAMP) THEN coalesce(k.order_gmv_usd * 0.01, 0) END) AS DECIMAL(38, 2))
        AS gmv_in_first_30_days_of_host_activation,
    count(DISTINCT CASE WHEN k.booked_at < CAST(c.show_host_activated_date + 365 AS TIMESTAMP) THEN k.show_id END)
        AS shows_with_orders_in_first_365_days_of_host_activation,
    count(CASE WHEN k.booked_at < CAST(c.show_host_activated_date + 365 AS TIMESTAMP) THEN k.order_id END)
        AS orders_in_first_365_days_of_host_activation,
    CAST(sum(CASE WHEN k.booked_at < CAST(c.show_host_activated_date + 365 AS TIMESTAMP) THEN k.order_number_items END) AS BIGINT)
        AS order_items_in_first_365_days_of_host_activation,
    CAST(sum(CASE WHEN k.booked_at < CAST(c.show_host_activated_date + 365 AS TIMESTAMP) THEN coalesce(k.order_gmv_usd * 0.01, 0) END) AS DECIMAL(38, 2))
        AS gmv_in_first_365_days_of_host_activation
FROM cohort c
LEFT JOIN k ON k.credited_host_id = c.host_id
WHERE c.is_seller_activated_prior_to_host_activation = 'No'
GROUP BY ALL
