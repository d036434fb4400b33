-- Orders and GMV per credited host over current order versions (the stream's final result).
SELECT credited_host_id, count(order_id) AS orders,
    CAST(sum(coalesce(order_gmv_usd, 0) * 0.01) AS DECIMAL(38, 2)) AS gmv
FROM ({{credited_latest_orders}}) AS k
WHERE credited_host_id IS NOT NULL
GROUP BY credited_host_id
