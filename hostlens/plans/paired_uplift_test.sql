-- Paired t statistic of top hosts' GMV uplift (post minus prior year).
WITH u AS (
    SELECT host_id, CAST(coalesce(gmv_post_365_days_of_host_activation_show_own_listings, 0)
          + coalesce(gmv_post_365_days_of_host_activation_show_community_listings, 0)
          + coalesce(gmv_post_365_days_of_host_activation_non_show_platform_order, 0)
          - coalesce(gmv_prior_365_days_of_host_activation, 0) AS DOUBLE) AS uplift
    FROM ({{host_gmv_pre_post}}) AS g
),
s AS (SELECT count(host_id) AS n, avg(uplift) AS mean_uplift, stddev_samp(uplift) AS sd FROM u)
SELECT n, mean_uplift,
    CASE WHEN n >= 2 THEN sd END AS sd_uplift,
    CASE WHEN n >= 2 AND sd <> 0 THEN mean_uplift / (sd / sqrt(n)) END AS t_stat
FROM s
