-- Calendar date of each creator's latest show start.
SELECT creator_id, max(CAST(start_at AS DATE)) AS last_show_hosted_date
FROM dw_shows WHERE creator_id IS NOT NULL GROUP BY creator_id
