-- Per creator: show count, first and last start, median days between starts.
WITH s AS (
    SELECT creator_id, start_at,
        epoch_us(start_at - lag(start_at) OVER (PARTITION BY creator_id ORDER BY start_at, show_id)) / 86400000000.0 AS gap
    FROM dw_shows WHERE creator_id IS NOT NULL AND start_at IS NOT NULL
)
SELECT creator_id, count(*) AS show_count, min(start_at) AS first_show_at, max(start_at) AS last_show_at,
    quantile_cont(gap, 0.5) AS median_gap_days
FROM s GROUP BY creator_id
