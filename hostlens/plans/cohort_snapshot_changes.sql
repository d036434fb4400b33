-- Hosts whose 'show_host' label moved into or out of tiers 4-5 between 2024-07-01 and 2025-07-01.
WITH c AS (
    SELECT DISTINCT id, user_type, user_segment_daily, start_date FROM dw_user_segments
    WHERE user_type = 'show_host' AND user_segment_daily IS NOT NULL AND start_date IS NOT NULL
),
before_label AS (
    SELECT id, user_segment_daily FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY start_date DESC, user_segment_daily DESC) AS rn
        FROM c WHERE start_date <= DATE '2024-07-01'
    ) AS r WHERE rn = 1
),
after_label AS (
    SELECT id, user_segment_daily, start_date FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY start_date DESC, user_segment_daily DESC) AS rn
        FROM c WHERE start_date <= DATE '2025-07-01'
    ) AS r WHERE rn = 1
),
flags AS (
    SELECT a.id,
        b.user_segment_daily AS segment_before,
        a.user_segment_daily AS segment_after,
        a.start_date AS since_date,
        coalesce(b.user_segment_daily IN ('Segment 4: $25k to $200k', 'Segment 5: >=$200k'), false) AS was_top,
        a.user_segment_daily IN ('Segment 4: $25k to $200k', 'Segment 5: >=$200k') AS is_top
    FROM after_label a LEFT JOIN before_label b ON b.id = a.id
)
SELECT id AS host_id,
    CASE WHEN is_top AND NOT was_top THEN 'entered' ELSE 'left' END AS change,
    segment_before, segment_after, since_date
FROM flags
WHERE is_top <> was_top
