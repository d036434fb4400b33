-- Per top host: distinct buyers of credited orders (current versions) in the 365 days
-- before and after midnight of the host date, buyers in both, buyers new after, and
-- the share of prior buyers retained.
WITH k AS ({{credited_latest_orders}}),
c AS (
    SELECT host_id, show_host_activated_date AS a FROM ({{top_host_cohort}}) AS t
    WHERE show_host_activated_date IS NOT NULL
),
hb AS (
    SELECT c.host_id, k.buyer_id,
        max(CASE WHEN k.booked_at < c.a THEN 1 ELSE 0 END) AS in_prior,
        max(CASE WHEN k.booked_at >= c.a THEN 1 ELSE 0 END) AS in_post
    FROM k JOIN c ON k.credited_host_id = c.host_id
    WHERE k.buyer_id IS NOT NULL
      AND k.booked_at >= c.a - INTERVAL 365 DAY AND k.booked_at < c.a + INTERVAL 365 DAY
    GROUP BY c.host_id, k.buyer_id
)
SELECT host_id,
    sum(in_prior) AS prior_buyers,
    sum(in_post) AS post_buyers,
    sum(in_prior * in_post) AS retained_buyers,
    sum((1 - in_prior) * in_post) AS new_buyers,
    CASE WHEN sum(in_prior) > 0 THEN sum(in_prior * in_post) / sum(in_prior) END AS retention_rate
FROM hb
GROUP BY host_id
