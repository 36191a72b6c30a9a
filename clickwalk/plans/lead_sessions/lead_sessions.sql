-- uses: lead_routes
SELECT email, session_key, started_at, len(pages) AS views, array_to_string(pages, ' > ') AS route,
       inclusion, origin, outcome
FROM lead_routes
