-- The sessions with an ad click id.
SELECT date_trunc('week', min(event_date))::DATE AS week_start, max(nullif(campaign_id, '')) AS campaign_id
FROM web_events
WHERE host = 'www.example.com' AND visitor_id IS NOT NULL AND session_id IS NOT NULL
GROUP BY visitor_id, session_id HAVING bool_or(click_id <> '')
