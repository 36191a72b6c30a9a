-- The days and the number of the paid sessions' page_view events.
-- uses: paid_sessions_table
SELECT min(event_date) AS first_day, max(event_date) AS last_day, count(*) AS pageviews
FROM web_events JOIN paid_sessions_table USING (visitor_id, session_id)
WHERE host = 'www.example.com' AND event_name = 'page_view'
