-- First date each user entered tier 4 or 5 as a show host.
SELECT id, min(start_date) AS first_reached_date
FROM dw_user_segments
WHERE user_type = 'show_host' AND user_segment_daily IN ('Segment 4: $25k to $200k', 'Segment 5: >=$200k')
GROUP BY id
