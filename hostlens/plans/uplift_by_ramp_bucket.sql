-- Hosts, prior and post GMV totals and mean uplift per ramp label.
WITH u AS (
    SELECT host_id, first_to_become_a_top_host_after_host_activation AS ramp,
        coalesce(gmv_prior_365_days_of_host_activation, 0) AS prior,
        coalesce(gmv_post_365_days_of_host_activation_show_own_listings, 0)
          + coalesce(gmv_post_365_days_of_host_activation_show_community_listings, 0)
          + coalesce(gmv_post_365_days_of_host_activation_non_show_platform_order, 0) AS post
    FROM ({{host_gmv_pre_post}}) AS g
)
SELECT ramp AS first_to_become_a_top_host_after_host_activation,
    count(host_id) AS hosts,
    CAST(sum(prior) AS DECIMAL(38, 2)) AS total_prior,
    CAST(sum(post) AS DECIMAL(38, 2)) AS total_post,
    avg(CAST(post - prior AS DOUBLE)) AS mean_uplift
FROM u GROUP BY ramp
