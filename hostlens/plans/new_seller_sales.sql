-- For top hosts who did not sell before hosting: order rows where the host is
-- the seller, by channel from the seller's point of view, lifetime and in the
-- first 30 and 365 days after the host date (no lower bound).
WITH cohort AS ({{top_host_cohort}}),
o AS (
    SELECT o.order_id, o.seller_id, o.show_id, o.booked_at, o.order_number_items, o.order_gmv_usd, s.creator_id
    FROM dw_orders o LEFT JOIN dw_shows s ON s.show_id = o.show_id
)
SELECT
    c.host_id, c.username, c.joined_date, c.seller_activated_date, c.show_host_activated_date,
    c.live_show_host_activated_date, c.last_show_hosted_date, c.first_time_they_reached_seg_4_or_5,
    c.is_seller_activated_prior_to_host_activation, c.seller_activated_days_since_joined,
    c.host_activated_days_since_seller_activated, c.host_activated_days_since_joined,
    c.first_reached_seg_4or_5_since_host_activated, c.live_show_host_activated_days_since_host_activation,
    c.days_since_host_activated, c.days_since_last_show_hosted,
    CASE WHEN o.show_id IS NOT NULL AND c.host_id = o.creator_id THEN 'show_order'
         WHEN o.show_id IS NULL THEN 'platform_order'
         ELSE 'sold_by_other_hosts_through_st_show' END AS order_type,
    count(DISTINCT o.show_id) AS overall_shows_with_orders,
    count(o.order_id) AS over_all_orders,
    CAST(sum(o.order_number_items) AS BIGINT) AS over_all_order_items,
    CAST(sum(coalesce(o.order_gmv_usd * 0.01, 0)) AS DECIMAL(38, 2)) AS over_all_gmv,
    count(DISTINCT CASE WHEN o.booked_at < CAST(c.show_host_activated_date + 30 AS TIMESTAMP) THEN o.show_id END)
        AS shows_with_orders_in_first_30_days_of_host_activation,
    count(CASE WHEN o.booked_at < CAST(c.show_host_activated_date + 30 AS TIMESTAMP) THEN o.order_id END)
        AS orders_in_first_30_days_of_host_activation,
    CAST(sum(CASE WHEN o.booked_at < CAST(c.show_host_activated_date + 30 AS TIMESTAMP) THEN o.order_number_items END) AS BIGINT)
        AS order_items_in_first_30_days_of_host_activation,
    CAST(sum(CASE WHEN o.booked_at < CAST(c.show_host_activated_date + 30 AS TIMESTAMP) THEN coalesce(o.order_gmv_usd * 0.01, 0) END) AS DECIMAL(38, 2))
        AS gmv_in_first_30_days_of_host_activation,
    count(DISTINCT CASE WHEN o.booked_at < CAST(c.show_host_activated_date + 365 AS TIMESTAMP) THEN o.show_id END)
        AS shows_with_orders_in_first_365_days_of_host_activation,
    count(CASE WHEN o.booked_at < CAST(c.show_host_activated_date + 365 AS TIMESTAMP) THEN o.order_id END)
        AS orders_in_first_365_days_of_host_activation,
    CAST(sum(CASE WHEN o.booked_at < CAST(c.show_host_activated_date + 365 AS TIMESTAMP) THEN o.order_number_items END) AS BIGINT)
        AS order_items_in_first_365_days_of_host_activation,
    CAST(sum(CASE WHEN o.booked_at < CAST(c.show_host_activated_date + 365 AS TIMESTAMP) THEN coalesce(o.order_gmv_usd * 0.01, 0) END) AS DECIMAL(38, 2))
        AS gmv_in_first_365_days_of_host_activation
FROM cohort c
LEFT JOIN o ON o.seller_id = c.host_id
WHERE c.is_seller_activated_prior_to_host_activation = 'No'
GROUP BY ALL
