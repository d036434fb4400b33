-- Per credited host: distinct buyers, buyers with two or more orders, and their share.
WITH per_buyer AS (
    SELECT credited_host_id, buyer_id, count(*) AS n
    FROM ({{credited_latest_orders}}) AS k
    WHERE buyer_id IS NOT NULL AND credited_host_id IS NOT NULL
    GROUP BY ALL
)
SELECT credited_host_id,
    count(*) AS buyers,
    count(CASE WHEN n >= 2 THEN 1 END) AS repeat_buyers,
    count(CASE WHEN n >= 2 THEN 1 END) / count(*) AS repeat_rate
FROM per_buyer
GROUP BY credited_host_id
