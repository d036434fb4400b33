-- The ten highest-GMV shows with orders per month of their start (ties: smaller id).
WITH perf AS ({{show_performance}}),
dated AS (
    SELECT p.*, CAST(date_trunc('month', s.start_at) AS DATE) AS month
    FROM perf p JOIN dw_shows s ON s.show_id = p.show_id
    WHERE s.start_at IS NOT NULL AND p.orders > 0
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY gmv DESC, show_id) AS INTEGER) AS rank FROM dated
)
SELECT month, rank, show_id, creator_id, gmv FROM ranked WHERE rank <= 10
