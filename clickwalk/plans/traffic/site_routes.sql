-- One row per session with a view: its origin and the list of its steps.
-- uses: site_pageviews, session_origins
SELECT visitor_id, session_id, origin, start_date, min(ts) AS started_at,
       list(path ORDER BY view_no) FILTER (next_path IS DISTINCT FROM path) AS paths
FROM site_pageviews JOIN session_origins USING (visitor_id, session_id)
GROUP BY ALL
