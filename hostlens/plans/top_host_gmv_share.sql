-- Per booking month (current order versions): hosts with credited orders, those who ever
-- reached tier 4 or 5 as show host, credited GMV, the top hosts' part and its share.
WITH k AS ({{credited_latest_orders}}),
top AS (
    SELECT DISTINCT id FROM dw_user_segments
    WHERE user_type = 'show_host' AND user_segment_daily IN ('Segment 4: $25k to $200k', 'Segment 5: >=$200k')
),
hm AS (
    SELECT credited_host_id, CAST(date_trunc('month', booked_at) AS DATE) AS m, sum(coalesce(order_gmv_usd, 0)) AS g
    FROM k WHERE credited_host_id IS NOT NULL AND booked_at IS NOT NULL
    GROUP BY 1, 2
)
SELECT m AS booking_month,
    count(*) AS active_hosts,
    count(t.id) AS active_top_hosts,
    CAST(sum(g) * 0.01 AS DECIMAL(38, 2)) AS credited_gmv,
    CAST(coalesce(sum(CASE WHEN t.id IS NOT NULL THEN g END), 0) * 0.01 AS DECIMAL(38, 2)) AS top_host_gmv,
    CASE WHEN sum(g) > 0
         THEN CAST(coalesce(sum(CASE WHEN t.id IS NOT NULL THEN g END), 0) AS DOUBLE) / CAST(sum(g) AS DOUBLE) END
        AS top_host_share
FROM hm LEFT JOIN top t ON t.id = hm.credited_host_id
GROUP BY 1
