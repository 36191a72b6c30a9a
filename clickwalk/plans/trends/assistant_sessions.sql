-- uses: site_routes
WITH first_events AS (
    SELECT *, coalesce(nullif(event_source, ''), traffic_source) AS source FROM web_events
    WHERE host = 'www.example.com'
    QUALIFY ts = min(ts) OVER (PARTITION BY visitor_id, session_id)
), referred AS (
    SELECT visitor_id, session_id,
           min(CASE WHEN source ILIKE '%chatgpt%' THEN 'chatgpt' WHEN source ILIKE '%askwex%' THEN 'askwex' END)
               AS assistant
    FROM first_events GROUP BY ALL HAVING count(*) FILTER (click_id <> '') = 0
)
SELECT date_trunc('week', start_date)::DATE AS week_start, assistant, count(*) AS sessions,
       count(*) FILTER (paths[-1] = '/gate') AS reached
FROM referred JOIN site_routes USING (visitor_id, session_id)
WHERE assistant IS NOT NULL GROUP BY ALL
