-- uses: site_routes, classified_leads, lead_routes
WITH recent AS (FROM classified_leads WHERE (SELECT max(event_date) FROM web_events) - submitted_on BETWEEN 0 AND 26)
SELECT *, n / nullif(total, 0) AS rate FROM (
    SELECT 'visitors', count(DISTINCT visitor_id), count(DISTINCT (visitor_id, session_id)) FROM web_events
    WHERE host = 'www.example.com' AND event_name = 'page_view' AND visitor_id IS NOT NULL AND session_id IS NOT NULL
      AND event_date > (SELECT max(event_date) - 10 FROM web_events)
    UNION ALL SELECT 'form reach', count(*) FILTER (paths[-1] = '/gate'), count(*) FROM site_routes
    UNION ALL SELECT 'booked', count(*) FILTER (booked), count(*) FROM recent
    UNION ALL SELECT 'kept', count(*) FILTER (kept), count(*) FROM recent
    UNION ALL SELECT 'lead sessions', count(*) FILTER (pages[-1] = '/gate' AND outcome = 'booked'), count(*)
              FROM lead_routes WHERE inclusion = 'www'
) tiles(tile, n, total)
