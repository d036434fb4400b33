-- Per role and tier label: segment entries, and how many had GMV in the 365 days before
-- the entry below, within or above the label's band (current order versions; as seller the
-- orders sold, as show host the orders credited), and the share within.
WITH latest AS ({{latest_order_versions}}),
credited AS (
    SELECT o.seller_id,
        CASE WHEN o.show_id IS NOT NULL THEN s.creator_id ELSE o.seller_id END AS host_id,
        CAST(o.booked_at AS DATE) AS d,
        coalesce(o.order_gmv_usd, 0) AS g
    FROM latest o LEFT JOIN dw_shows s ON s.show_id = o.show_id
    WHERE o.booked_at IS NOT NULL
),
person_days AS (
    SELECT seller_id AS id, 'seller' AS user_type, d, g FROM credited WHERE seller_id IS NOT NULL
    UNION ALL
    SELECT host_id AS id, 'show_host' AS user_type, d, g FROM credited WHERE host_id IS NOT NULL
),
seg AS (
    SELECT DISTINCT id, user_type, user_segment_daily, start_date FROM dw_user_segments
    WHERE user_type IS NOT NULL AND user_segment_daily IS NOT NULL AND start_date IS NOT NULL
),
windowed AS (
    SELECT s.id, s.user_type, s.user_segment_daily, s.start_date, coalesce(sum(p.g), 0) AS t
    FROM seg s LEFT JOIN person_days p
      ON p.id = s.id AND p.user_type = s.user_type
     AND p.d >= s.start_date - INTERVAL 365 DAY AND p.d < s.start_date
    GROUP BY s.id, s.user_type, s.user_segment_daily, s.start_date
),
bands AS (
    SELECT * FROM (VALUES
        ('Segment 0: $0', CAST(NULL AS BIGINT), CAST(1 AS BIGINT)),
        ('Segment 1: <$500', 1, 50000),
        ('Segment 2: $500 to $5k', 50000, 500000),
        ('Segment 3: $5k to $25k', 500000, 2500000),
        ('Segment 4: $25k to $200k', 2500000, 20000000),
        ('Segment 5: >=$200k', 20000000, NULL)
    ) AS b(label, lo, hi)
),
tested AS (
    SELECT t.user_type, t.user_segment_daily,
        CASE WHEN b.label IS NULL THEN NULL
             WHEN b.lo IS NOT NULL AND t.t < b.lo THEN 'below'
             WHEN b.hi IS NOT NULL AND t.t >= b.hi THEN 'above'
             ELSE 'within' END AS test
    FROM windowed t LEFT JOIN bands b ON b.label = t.user_segment_daily
)
SELECT user_type, user_segment_daily,
    count(*) AS tier_entries,
    count(CASE WHEN test = 'below' THEN 1 END) AS below_band,
    count(CASE WHEN test = 'within' THEN 1 END) AS within_band,
    count(CASE WHEN test = 'above' THEN 1 END) AS above_band,
    count(CASE WHEN test = 'within' THEN 1 END) / count(*) AS share_within
FROM tested
GROUP BY user_type, user_segment_daily
