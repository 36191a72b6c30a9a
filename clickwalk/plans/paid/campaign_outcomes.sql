-- uses: paid_sessions_table, site_routes
SELECT paid.origin, count(*) AS sessions, count(*) FILTER (paths && ['/gate', '/thanks']) AS reached,
       count(*) FILTER ('/thanks' IN paths) AS submitted,
       row_number() OVER (ORDER BY submitted DESC, sessions DESC, paid.origin)::INT AS place
FROM paid_sessions_table paid JOIN site_routes USING (visitor_id, session_id)
GROUP BY paid.origin
