-- Per creator, runs of shows separated by breaks of more than 30 days.
WITH s AS (
    SELECT creator_id, show_id, start_at,
        CASE WHEN start_at - lag(start_at) OVER w <= INTERVAL 30 DAY THEN 0 ELSE 1 END AS new_session
    FROM dw_shows WHERE creator_id IS NOT NULL AND start_at IS NOT NULL
    WINDOW w AS (PARTITION BY creator_id ORDER BY start_at, show_id)
),
n AS (
    SELECT *, CAST(sum(new_session) OVER (PARTITION BY creator_id ORDER BY start_at, show_id
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS session_no
    FROM s
)
SELECT creator_id, session_no, min(start_at) AS session_start, max(start_at) AS session_end, count(*) AS show_count
FROM n GROUP BY creator_id, session_no
