-- Top hosts in total, those who sold before hosting, and the rest.
SELECT
    count(host_id) AS host_count,
    count(CASE WHEN is_seller_activated_prior_to_host_activation = 'Yes' THEN host_id END) AS hosts_who_were_seller_activated,
    count(CASE WHEN is_seller_activated_prior_to_host_activation = 'No' THEN host_id END) AS seller_activated_after_becoming_host
FROM ({{top_host_cohort}}) AS cohort
