-- Complete segment rows, each distinct row once, with the tier number of the label.
SELECT DISTINCT id, user_type, user_segment_daily, start_date,
    TRY_CAST(NULLIF(regexp_extract(user_segment_daily, '^Segment ([0-9]+):', 1), '') AS INTEGER) AS segment_level
FROM dw_user_segments
WHERE user_type IS NOT NULL AND user_segment_daily IS NOT NULL AND start_date IS NOT NULL
