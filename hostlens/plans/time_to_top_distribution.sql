-- Distinct hosts of the before/after table per short ramp label and seller era.
SELECT
    CASE WHEN first_reached_seg_4or_5_since_host_activated <= 10 THEN 'atleast_10_days'
         WHEN first_reached_seg_4or_5_since_host_activated <= 30 THEN 'between_10_to_30_days'
         WHEN first_reached_seg_4or_5_since_host_activated <= 90 THEN 'between_30_to_90_days'
         WHEN first_reached_seg_4or_5_since_host_activated <= 120 THEN 'between_90_to_120_days'
         WHEN first_reached_seg_4or_5_since_host_activated <= 364 THEN 'between_120_to_365_days'
         WHEN first_reached_seg_4or_5_since_host_activated <= 499 THEN 'between_120_to_500_days'
         ELSE 'more_than_500_days' END AS first_to_become_a_top_host_after_host_activation,
    CASE WHEN seller_activated_date < DATE '2022-09-22' THEN 'yes' ELSE 'no' END AS is_seller_activated_before_shows_introduced,
    count(DISTINCT host_id) AS host_count
FROM ({{pre_post_metrics}}) AS pre_post
GROUP BY ALL
