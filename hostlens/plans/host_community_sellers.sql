-- Per credited host, community-listing orders only (current versions): distinct sellers,
-- orders, exact GMV, and the largest seller's share of that GMV when it is positive.
WITH pairs AS (
    SELECT credited_host_id, seller_id, count(*) AS o, sum(coalesce(order_gmv_usd, 0)) AS g
    FROM ({{credited_latest_orders}}) AS k
    WHERE sold_type = 'show_order_community_listing'
    GROUP BY credited_host_id, seller_id
)
SELECT credited_host_id,
    count(seller_id) AS community_sellers,
    sum(o) AS community_orders,
    CAST(sum(g) * 0.01 AS DECIMAL(38, 2)) AS community_gmv,
    CASE WHEN sum(g) > 0 THEN CAST(max(g) AS DOUBLE) / CAST(sum(g) AS DOUBLE) END AS top_seller_share
FROM pairs
GROUP BY credited_host_id
