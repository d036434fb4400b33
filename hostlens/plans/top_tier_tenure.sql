-- Per host with a top spell: first top date, days in top up to 2025-07-01, exits, current label.
WITH s AS (SELECT * FROM ({{segment_spells}}) AS x WHERE user_type = 'show_host'),
t AS (
    SELECT id, spell_no, user_segment_daily, spell_start,
        user_segment_daily IN ('Segment 4: $25k to $200k', 'Segment 5: >=$200k') AS is_top,
        lead(spell_start) OVER (PARTITION BY id ORDER BY spell_no) AS next_start,
        lead(user_segment_daily IN ('Segment 4: $25k to $200k', 'Segment 5: >=$200k')) OVER (PARTITION BY id ORDER BY spell_no) AS next_top
    FROM s
)
SELECT id,
    min(spell_start) FILTER (WHERE is_top) AS first_top_date,
    CAST(coalesce(sum(date_diff('day', spell_start, least(coalesce(next_start, DATE '2025-07-01'), DATE '2025-07-01')))
         FILTER (WHERE is_top AND spell_start < DATE '2025-07-01'), 0) AS BIGINT) AS days_in_top,
    count(*) FILTER (WHERE is_top AND next_top = false) AS exits,
    arg_max(user_segment_daily, spell_no) FILTER (WHERE spell_start <= DATE '2025-07-01') AS current_segment
FROM t
GROUP BY id
HAVING bool_or(is_top)
