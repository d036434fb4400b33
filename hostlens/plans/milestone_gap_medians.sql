-- Exact quartiles (linear interpolation) of each lifecycle gap of top hosts per prior-seller flag.
WITH c AS ({{top_host_cohort}}),
long AS (
    SELECT is_seller_activated_prior_to_host_activation AS flag, 'seller_activated_days_since_joined' AS gap, seller_activated_days_since_joined AS v FROM c
    UNION ALL SELECT is_seller_activated_prior_to_host_activation, 'host_activated_days_since_seller_activated', host_activated_days_since_seller_activated FROM c
    UNION ALL SELECT is_seller_activated_prior_to_host_activation, 'host_activated_days_since_joined', host_activated_days_since_joined FROM c
    UNION ALL SELECT is_seller_activated_prior_to_host_activation, 'first_reached_seg_4or_5_since_host_activated', first_reached_seg_4or_5_since_host_activated FROM c
    UNION ALL SELECT is_seller_activated_prior_to_host_activation, 'live_show_host_activated_days_since_host_activation', live_show_host_activated_days_since_host_activation FROM c
)
SELECT flag AS is_seller_activated_prior_to_host_activation, gap, count(v) AS hosts,
    quantile_cont(CAST(v AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(v AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(v AS DOUBLE), 0.75) AS p75
FROM long WHERE v IS NOT NULL GROUP BY flag, gap
