-- The hundred top hosts with the highest post-activation GMV (ties: smaller id).
WITH g AS ({{host_gmv_pre_post}}),
scored AS (
    SELECT host_id, username,
        CAST(coalesce(gmv_prior_365_days_of_host_activation, 0) AS DECIMAL(38, 2)) AS prior_gmv,
        CAST(coalesce(gmv_post_365_days_of_host_activation_show_own_listings, 0)
           + coalesce(gmv_post_365_days_of_host_activation_show_community_listings, 0)
           + coalesce(gmv_post_365_days_of_host_activation_non_show_platform_order, 0) AS DECIMAL(38, 2)) AS post_gmv
    FROM g
),
ranked AS (SELECT *, CAST(row_number() OVER (ORDER BY post_gmv DESC, host_id) AS INTEGER) AS rank FROM scored)
SELECT rank, host_id, username, prior_gmv, post_gmv FROM ranked WHERE rank <= 100
