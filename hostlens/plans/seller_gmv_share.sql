-- Each seller's GMV, orders, share of all GMV and rank (GMV descending, then id).
WITH per_seller AS (
    SELECT seller_id, count(order_id) AS orders, sum(coalesce(order_gmv_usd, 0) * 0.01) AS gmv
    FROM ({{latest_order_versions}}) AS o
    WHERE seller_id IS NOT NULL
    GROUP BY seller_id
)
SELECT seller_id, orders, CAST(gmv AS DECIMAL(38, 2)) AS gmv,
    CASE WHEN sum(gmv) OVER () = 0 THEN NULL ELSE CAST(gmv AS DOUBLE) / CAST(sum(gmv) OVER () AS DOUBLE) END AS share,
    row_number() OVER (ORDER BY gmv DESC, seller_id) AS rank
FROM per_seller
