-- One row per host of the before/after table: GMV in the 365 days before host
-- activation beside the 365 days after, split by own, community and platform.
SELECT
    host_id,
    username,
    is_seller_activated_prior_to_host_activation,
    CASE WHEN seller_activated_date < DATE '2022-09-22' THEN 'yes' ELSE 'no' END AS is_seller_activated_before_shows_introduced,
    CASE WHEN first_reached_seg_4or_5_since_host_activated <= 10 THEN 'within_10_days'
         WHEN first_reached_seg_4or_5_since_host_activated <= 30 THEN 'within_10_to_30_days'
         WHEN first_reached_seg_4or_5_since_host_activated <= 90 THEN 'within__30_to_90_days'
         WHEN first_reached_seg_4or_5_since_host_activated <= 120 THEN 'within__90_to_120_days'
         WHEN first_reached_seg_4or_5_since_host_activated <= 364 THEN 'within__120_to_365_days'
         WHEN first_reached_seg_4or_5_since_host_activated <= 499 THEN 'within__365_to_500_days'
         ELSE 'more_than_500_days' END AS first_to_become_a_top_host_after_host_activation,
    CASE WHEN days_since_last_show_hosted > 365 THEN 'More than 12 months since last show hosted'
         WHEN days_since_last_show_hosted > 120 THEN 'More than 6 to 12 months since last show hosted'
         WHEN days_since_last_show_hosted > 30 THEN 'More than 1 to 6 months since  last show hosted'
         ELSE 'active_host' END AS months_since_host_have_done_their_last_show,
    CAST(sum(CASE WHEN post_pre_host_activation = 'prior_365_days_of_host_activation' THEN coalesce(over_all_gmv, 0) END) AS DECIMAL(38, 2))
        AS gmv_prior_365_days_of_host_activation,
    CAST(sum(CASE WHEN post_pre_host_activation = 'post_365_days_of_host_activation' AND sold_type = 'show_order_own_listing' THEN coalesce(over_all_gmv, 0) END) AS DECIMAL(38, 2))
        AS gmv_post_365_days_of_host_activation_show_own_listings,
    CAST(sum(CASE WHEN post_pre_host_activation = 'post_365_days_of_host_activation' AND sold_type = 'show_order_community_listing' THEN coalesce(over_all_gmv, 0) END) AS DECIMAL(38, 2))
        AS gmv_post_365_days_of_host_activation_show_community_listings,
    CAST(sum(CASE WHEN post_pre_host_activation = 'post_365_days_of_host_activation' AND sold_type = 'platform_order' THEN coalesce(over_all_gmv, 0) END) AS DECIMAL(38, 2))
        AS gmv_post_365_days_of_host_activation_non_show_platform_order
FROM ({{pre_post_metrics}}) AS pre_post
GROUP BY ALL
