-- uses: site_funnel_rows, site_routes
WITH sessions AS (
    SELECT visitor_id, session_id, (SELECT max(event_date) FROM web_events) - start_date AS age,
           row_number() OVER (PARTITION BY visitor_id ORDER BY started_at, session_id) AS nth
    FROM site_routes
)
SELECT period, audience, kind, c, src, dst, truncated, count(*) AS n
FROM site_funnel_rows JOIN sessions USING (visitor_id, session_id)
JOIN (VALUES ('all', NULL), ('28 days', 28), ('7 days', 7)) periods(period, span) ON span IS NULL OR age < span
JOIN (VALUES ('all'), ('new'), ('returning')) audiences(audience)
    ON audience IN ('all', if(nth = 1, 'new', 'returning'))
GROUP BY ALL
