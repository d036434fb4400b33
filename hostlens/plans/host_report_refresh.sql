-- Row counts of the eight results of one study run.
SELECT 'top_host_cohort' AS result, count(*) AS row_count FROM ({{top_host_cohort}}) AS a
UNION ALL SELECT 'pre_post_metrics', count(*) FROM ({{pre_post_metrics}}) AS b
UNION ALL SELECT 'new_seller_sales', count(*) FROM ({{new_seller_sales}}) AS c
UNION ALL SELECT 'new_seller_hosting', count(*) FROM ({{new_seller_hosting}}) AS d
UNION ALL SELECT 'host_gmv_pre_post', count(*) FROM ({{host_gmv_pre_post}}) AS e
UNION ALL SELECT 'new_seller_gmv_post', count(*) FROM ({{new_seller_gmv_post}}) AS f
UNION ALL SELECT 'cohort_counts', count(*) FROM ({{cohort_counts}}) AS g
UNION ALL SELECT 'time_to_top_distribution', count(*) FROM ({{time_to_top_distribution}}) AS h
