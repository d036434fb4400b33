-- Ramp (long and short label sets), recency and launch-era labels per top host.
SELECT
    host_id,
    CASE WHEN first_reached_seg_4or_5_since_host_activated <= 10 THEN 'within_10_days'
         WHEN first_reached_seg_4or_5_since_host_activated <= 30 THEN 'within_10_to_30_days'
         WHEN first_reached_seg_4or_5_since_host_activated <= 90 THEN 'within__30_to_90_days'
         WHEN first_reached_seg_4or_5_since_host_activated <= 120 THEN 'within__90_to_120_days'
         WHEN first_reached_seg_4or_5_since_host_activated <= 364 THEN 'within__120_to_365_days'
         WHEN first_reached_seg_4or_5_since_host_activated <= 499 THEN 'within__365_to_500_days'
         ELSE 'more_than_500_days' END AS first_to_become_a_top_host_after_host_activation,
    CASE WHEN first_reached_seg_4or_5_since_host_activated <= 10 THEN 'atleast_10_days'
         WHEN first_reached_seg_4or_5_since_host_activated <= 30 THEN 'between_10_to_30_days'
         WHEN first_reached_seg_4or_5_since_host_activated <= 90 THEN 'between_30_to_90_days'
         WHEN first_reached_seg_4or_5_since_host_activated <= 120 THEN 'between_90_to_120_days'
         WHEN first_reached_seg_4or_5_since_host_activated <= 364 THEN 'between_120_to_365_days'
         WHEN first_reached_seg_4or_5_since_host_activated <= 499 THEN 'between_120_to_500_days'
         ELSE 'more_than_500_days' END AS ramp_label_short,
    CASE WHEN days_since_last_show_hosted > 365 THEN 'More than 12 months since last show hosted'
         WHEN days_since_last_show_hosted > 120 THEN 'More than 6 to 12 months since last show hosted'
         WHEN days_since_last_show_hosted > 30 THEN 'More than 1 to 6 months since  last show hosted'
         ELSE 'active_host' END AS months_since_host_have_done_their_last_show,
    CASE WHEN joined_date < DATE '2022-09-22' THEN 'yes' ELSE 'no' END AS is_joined_before_shows_introduced,
    CASE WHEN seller_activated_date < DATE '2022-09-22' THEN 'yes' ELSE 'no' END AS is_seller_activated_before_shows_introduced
FROM ({{top_host_cohort}}) AS cohort
