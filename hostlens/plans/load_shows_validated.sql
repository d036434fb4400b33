-- Shows with a creator and a start that do not end before they start, with whole minutes run.
SELECT show_id, creator_id, title, start_at, end_at,
    CAST(floor(epoch_us(end_at - start_at) / 60000000) AS BIGINT) AS duration_minutes
FROM dw_shows
WHERE creator_id IS NOT NULL AND start_at IS NOT NULL AND NOT coalesce(end_at < start_at, false)
