-- Hosts with orders from themselves, the order's seller, or hosts they buy from.
WITH o AS (
    SELECT *, coalesce(buyer_id = seller_id, false) OR coalesce(buyer_id = credited_host_id, false) AS own
    FROM ({{credited_latest_orders}}) AS c WHERE credited_host_id IS NOT NULL
), kinds AS (
    SELECT *, NOT own AND EXISTS (SELECT 1 FROM o AS r WHERE r.buyer_id = o.credited_host_id AND r.credited_host_id = o.buyer_id) AS mutual
    FROM o
)
SELECT credited_host_id, count(*) AS orders, CAST(coalesce(sum(order_gmv_usd), 0) * 0.01 AS DECIMAL(38, 2)) AS gmv,
    count(*) FILTER (own) AS own_orders,
    CAST(coalesce(sum(order_gmv_usd) FILTER (own), 0) * 0.01 AS DECIMAL(38, 2)) AS own_gmv,
    count(*) FILTER (mutual) AS mutual_orders,
    CAST(coalesce(sum(order_gmv_usd) FILTER (mutual), 0) * 0.01 AS DECIMAL(38, 2)) AS mutual_gmv
FROM kinds GROUP BY credited_host_id HAVING bool_or(own OR mutual)
