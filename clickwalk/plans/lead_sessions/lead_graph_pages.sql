-- uses: lead_views, lead_moves, coarse_buckets
WITH viewed AS (
    SELECT page, prop, count(*) AS visits, sum(dwell_s)::BIGINT AS dwell_s, count(DISTINCT email) AS visitors,
           count(*) FILTER (outcome = 'booked') AS visits_booked, count(*) FILTER (outcome = 'lost') AS visits_lost
    FROM lead_views GROUP BY ALL
), scoped AS (
    SELECT page, count(*) FILTER (scope = 'all' AND is_entry) AS entries, count(*) FILTER (scope = 'www') AS visits_www
    FROM lead_moves GROUP BY page
)
SELECT viewed.*, entries, visits_www, coalesce(bucket, '(other site pages)') AS bucket,
       CASE WHEN page IN ('/', 'homepage', '/pricing', '/gate', '/thanks') THEN 'core'
            WHEN prop = 'www' THEN coalesce(content_group, 'other') END AS content_group
FROM viewed JOIN scoped USING (page) LEFT JOIN coarse_buckets ON regexp_matches(page, pattern)
