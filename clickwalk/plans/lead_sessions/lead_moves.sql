-- Every lead view with the page that follows it, once for each scope that its session is in.
-- uses: lead_routes
SELECT scope, email, session_key, started_at, outcome, origin, channel, last_page,
       generate_subscripts(pages, 1) = 1 AS is_entry, unnest(pages) AS page, unnest(pages[2:]) AS next_page,
       unnest(dwells) AS dwell_s
FROM (SELECT *, pages[-1] AS last_page FROM lead_routes)
JOIN (VALUES ('all'), ('www')) scopes(scope) ON scope IN ('all', inclusion)
