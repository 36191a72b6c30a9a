-- The exact counts that the rolling sketches estimate.
WITH views AS (FROM web_events WHERE host = 'www.example.com' AND event_name = 'page_view' AND visitor_id IS NOT NULL)
SELECT end_date, count(visitor_id) AS pageviews, count(DISTINCT visitor_id) AS visitors,
       count(DISTINCT (visitor_id, session_id)) FILTER (session_id IS NOT NULL) AS sessions
FROM (SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE AS end_date FROM views)
LEFT JOIN views ON event_date BETWEEN end_date - 9 AND end_date
GROUP BY end_date
