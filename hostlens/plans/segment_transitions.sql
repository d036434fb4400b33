-- Moves from each label to the next spell's label per role: count and distinct users.
WITH s AS ({{segment_spells}}),
moves AS (
    SELECT id, user_type, user_segment_daily AS from_segment,
           lead(user_segment_daily) OVER (PARTITION BY id, user_type ORDER BY spell_no) AS to_segment,
           lead(spell_no) OVER (PARTITION BY id, user_type ORDER BY spell_no) AS next_no
    FROM s
)
SELECT user_type, from_segment, to_segment, count(*) AS transitions, count(DISTINCT id) AS users
FROM moves WHERE next_no IS NOT NULL GROUP BY ALL
