-- Prior and post GMV totals of top hosts per prior-seller flag and seller launch era.
SELECT is_seller_activated_prior_to_host_activation, is_seller_activated_before_shows_introduced,
    count(host_id) AS hosts,
    CAST(sum(coalesce(gmv_prior_365_days_of_host_activation, 0)) AS DECIMAL(38, 2)) AS total_prior,
    CAST(sum(coalesce(gmv_post_365_days_of_host_activation_show_own_listings, 0)) AS DECIMAL(38, 2)) AS total_post_own,
    CAST(sum(coalesce(gmv_post_365_days_of_host_activation_show_community_listings, 0)) AS DECIMAL(38, 2)) AS total_post_community,
    CAST(sum(coalesce(gmv_post_365_days_of_host_activation_non_show_platform_order, 0)) AS DECIMAL(38, 2)) AS total_post_platform
FROM ({{host_gmv_pre_post}}) AS g
GROUP BY ALL
