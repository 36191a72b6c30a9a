SELECT count(*) FILTER (visitor_id IS NULL OR session_id IS NULL OR page_path IS NULL) AS left_out,
       count(*) FILTER (visitor_id IS NULL) AS no_visitor,
       count(visitor_id) FILTER (session_id IS NULL) AS no_session,
       count(visitor_id) FILTER (session_id IS NOT NULL AND page_path IS NULL) AS no_path
FROM web_events
WHERE host = 'www.example.com' AND event_name = 'page_view'
