-- Shows missing a creator or start, ending before they start, or starting after 2025-07-01.
SELECT show_id, 'missing_creator' AS anomaly FROM dw_shows WHERE creator_id IS NULL
UNION ALL SELECT show_id, 'missing_start' FROM dw_shows WHERE start_at IS NULL
UNION ALL SELECT show_id, 'end_before_start' FROM dw_shows WHERE end_at < start_at
UNION ALL SELECT show_id, 'starts_after_as_of' FROM dw_shows WHERE start_at >= TIMESTAMP '2025-07-02 00:00:00'
