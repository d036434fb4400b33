-- Maximal runs of an unchanged label per user and role over the clean segment rows.
WITH c AS (
    SELECT DISTINCT id, user_type, user_segment_daily, start_date FROM dw_user_segments
    WHERE user_type IS NOT NULL AND user_segment_daily IS NOT NULL AND start_date IS NOT NULL
),
marked AS (
    SELECT *, CASE WHEN lag(user_segment_daily) OVER w IS NOT DISTINCT FROM user_segment_daily THEN 0 ELSE 1 END AS new_spell
    FROM c WINDOW w AS (PARTITION BY id, user_type ORDER BY start_date, user_segment_daily)
),
numbered AS (
    SELECT *, CAST(sum(new_spell) OVER (PARTITION BY id, user_type ORDER BY start_date, user_segment_daily
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS spell_no
    FROM marked
),
spells AS (
    SELECT id, user_type, spell_no, any_value(user_segment_daily) AS user_segment_daily,
           min(start_date) AS spell_start, count(*) AS row_count
    FROM numbered GROUP BY id, user_type, spell_no
)
SELECT id, user_type, spell_no, user_segment_daily, spell_start,
    CAST(lead(spell_start) OVER (PARTITION BY id, user_type ORDER BY spell_no) - 1 AS DATE) AS spell_end,
    row_count
FROM spells
