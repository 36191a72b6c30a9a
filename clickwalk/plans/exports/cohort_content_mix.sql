-- uses: parsed_visits, all_page_views, lead_journeys
WITH read(cohort, view_no, path) AS (
    SELECT 'enterprise visitors', generate_subscripts(views, 1), unnest(views) FROM parsed_visits
    WHERE stage_reached = 3
    UNION ALL
    SELECT 'submitters', row_number() OVER (PARTITION BY visitor_id, session_id ORDER BY ts, path), path
    FROM all_page_views SEMI JOIN lead_journeys USING (visitor_id, session_id)
), sections(section, pattern) AS (
    VALUES ('homepage', '^/$'), ('pricing', '^/pricing$'), ('form', '^/gate$'),
           ('careers & about', '^/(careers|about-us$)'), ('blog', '^/(blog|glossary)'), ('features', '^/features'),
           ('industry', '^/industry'), ('comparisons', '^/comparisons')
), contents AS (
    SELECT path, coalesce(section, 'other') AS content
    FROM (SELECT DISTINCT path FROM read) LEFT JOIN sections ON regexp_matches(path, pattern)
)
SELECT cohort, content, count(*) AS views, count(*) FILTER (view_no = 1) AS landings,
       views / sum(views) OVER (PARTITION BY cohort) AS view_share,
       landings / sum(landings) OVER (PARTITION BY cohort) AS landing_share
FROM read JOIN contents USING (path) GROUP BY cohort, content
