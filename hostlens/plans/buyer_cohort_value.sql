-- Later activity of buyers by month and channel of their first order.
WITH o AS (
    SELECT *, CAST(date_trunc('month', booked_at) AS DATE) AS month
    FROM ({{credited_latest_orders}}) AS c WHERE buyer_id IS NOT NULL AND booked_at IS NOT NULL
), firsts AS (
    SELECT buyer_id, month AS first_month, sold_type AS first_sold_type FROM o
    QUALIFY row_number() OVER (PARTITION BY buyer_id ORDER BY booked_at, order_id) = 1
), sizes AS (SELECT first_month, first_sold_type, count(*) AS cohort_buyers FROM firsts GROUP BY ALL)
SELECT f.first_month, f.first_sold_type, CAST(date_diff('month', f.first_month, o.month) AS INT) AS months_since,
    any_value(s.cohort_buyers) AS cohort_buyers, count(DISTINCT o.buyer_id) AS active_buyers, count(*) AS orders,
    CAST(coalesce(sum(o.order_gmv_usd), 0) * 0.01 AS DECIMAL(38, 2)) AS gmv
FROM o JOIN firsts AS f ON f.buyer_id = o.buyer_id
JOIN sizes AS s ON s.first_month = f.first_month AND s.first_sold_type IS NOT DISTINCT FROM f.first_sold_type
GROUP BY f.first_month, f.first_sold_type, months_since
