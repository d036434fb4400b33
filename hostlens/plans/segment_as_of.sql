-- Each user's label per role in force on 2025-07-01.
WITH c AS (
    SELECT DISTINCT id, user_type, user_segment_daily, start_date FROM dw_user_segments
    WHERE user_type IS NOT NULL AND user_segment_daily IS NOT NULL AND start_date IS NOT NULL
      AND start_date <= DATE '2025-07-01'
)
SELECT id, user_type, user_segment_daily, start_date AS since_date FROM (
    SELECT *, row_number() OVER (PARTITION BY id, user_type ORDER BY start_date DESC, user_segment_daily DESC) AS rn FROM c
) AS r WHERE rn = 1
