-- Hosts whose before/after totals disagree with their labelled orders (none expected).
WITH t AS (
    SELECT host_id, CAST(sum(over_all_gmv) AS DECIMAL(38, 2)) AS table_gmv, CAST(sum(over_all_orders) AS BIGINT) AS table_orders
    FROM ({{pre_post_metrics}}) AS p GROUP BY host_id
),
r AS (
    SELECT host_id, CAST(sum(coalesce(gmv, 0)) AS DECIMAL(38, 2)) AS order_gmv, count(order_id) AS order_orders
    FROM ({{pre_post_order_labels}}) AS l GROUP BY host_id
)
SELECT coalesce(t.host_id, r.host_id) AS host_id, t.table_gmv, r.order_gmv, t.table_orders, r.order_orders
FROM t FULL JOIN r ON r.host_id = t.host_id
WHERE t.table_gmv IS DISTINCT FROM r.order_gmv OR t.table_orders IS DISTINCT FROM r.order_orders
