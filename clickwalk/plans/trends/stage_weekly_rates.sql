-- uses: classified_leads
WITH events AS (SELECT *, max(event_date) OVER () - event_date AS age FROM web_events QUALIFY host = 'www.example.com'),
recent AS (FROM classified_leads WHERE (SELECT max(event_date) FROM web_events) - submitted_on BETWEEN 0 AND 26)
SELECT *, n * 7 / window_days AS per_week FROM (
    SELECT 'sessions', 10, count(DISTINCT (visitor_id, session_id)) FROM events
    WHERE age < 10 AND event_name = 'page_view' AND visitor_id IS NOT NULL AND session_id IS NOT NULL
    UNION ALL SELECT 'demo starts', 10, count(*) FROM events WHERE age < 10 AND event_name = 'demo_start'
    UNION ALL SELECT 'signup clicks', 14, count(*) FROM events WHERE age < 14 AND event_name = 'signup_click'
    UNION ALL SELECT 'submissions', 27, count(*) FROM recent
    UNION ALL SELECT 'meetings booked', 27, count(*) FROM recent WHERE booked
    UNION ALL SELECT 'meetings kept', 27, count(*) FROM recent WHERE kept
) stages(stage, window_days, n)
