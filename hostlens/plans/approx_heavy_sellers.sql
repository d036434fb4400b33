-- Sellers holding at least one percent of all order rows with a seller (exact counts).
WITH c AS (SELECT seller_id, count(*) AS orders_estimate FROM dw_orders WHERE seller_id IS NOT NULL GROUP BY seller_id)
SELECT seller_id, orders_estimate FROM c
WHERE orders_estimate >= 0.01 * (SELECT count(*) FROM dw_orders WHERE seller_id IS NOT NULL)
