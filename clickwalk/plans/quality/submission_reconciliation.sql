-- uses: site_pageviews
WITH confirmations AS (
    SELECT visitor_id, min(ts) AS ts FROM site_pageviews WHERE path = '/thanks' GROUP BY visitor_id, session_id
), facts(what, happened) AS (
    SELECT 'tracked', ts FROM web_events WHERE host = 'www.example.com' AND event_name = 'form_submit'
    UNION ALL SELECT 'archived', submitted_at FROM leads
    UNION ALL SELECT 'confirmed', ts FROM confirmations
    UNION ALL SELECT 'leaked', ts FROM confirmations ANTI JOIN leads
        ON nullif(leads.visitor_id, '') = confirmations.visitor_id
       AND submitted_at BETWEEN ts - INTERVAL 30 MINUTE AND ts + INTERVAL 30 MINUTE
)
SELECT date_trunc('week', happened)::DATE AS week_start, count(*) FILTER (what = 'tracked') AS tracked,
       count(*) FILTER (what = 'archived') AS archived, count(*) FILTER (what = 'confirmed') AS confirmed,
       count(*) FILTER (what = 'leaked') AS leaked, tracked / nullif(archived, 0) AS tracked_ratio
FROM facts GROUP BY week_start
