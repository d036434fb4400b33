-- Changes of before/after figures by order rows loaded after 2025-01-01.
WITH labelled AS (
    SELECT h.host_id, o.order_gmv_usd AS cents, o.updated_at > TIMESTAMP '2025-01-01' AS late,
        EXISTS (SELECT 1 FROM dw_orders AS k WHERE k.order_id = o.order_id AND k.updated_at <= TIMESTAMP '2025-01-01') AS known,
        CASE WHEN o.booked_at < h.show_host_activated_date THEN 'prior' ELSE 'post' END AS period
    FROM dw_orders AS o LEFT JOIN dw_shows AS s ON s.show_id = o.show_id
    JOIN ({{top_host_cohort}}) AS h ON h.host_id = CASE WHEN o.show_id IS NULL THEN o.seller_id ELSE s.creator_id END
    WHERE o.booked_at >= h.show_host_activated_date - 365 AND o.booked_at < h.show_host_activated_date + 365
)
SELECT host_id, CASE period WHEN 'prior' THEN 'prior_365_days_of_host_activation' ELSE 'post_365_days_of_host_activation' END AS post_pre_host_activation,
    count(*) FILTER (NOT late) AS stored_orders, count(*) AS new_orders,
    CAST(coalesce(sum(cents) FILTER (NOT late), 0) * 0.01 AS DECIMAL(38, 2)) AS stored_gmv,
    CAST(coalesce(sum(cents), 0) * 0.01 AS DECIMAL(38, 2)) AS new_gmv,
    CAST(coalesce(sum(cents) FILTER (late AND NOT known), 0) * 0.01 AS DECIMAL(38, 2)) AS gmv_from_new_orders,
    CAST(coalesce(sum(cents) FILTER (late AND known), 0) * 0.01 AS DECIMAL(38, 2)) AS gmv_from_known_orders
FROM labelled GROUP BY host_id, period HAVING count(*) FILTER (late) > 0
