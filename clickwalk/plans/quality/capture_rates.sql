-- uses: click_sessions
SELECT measure, date_trunc('week', happened)::DATE AS week_start, count(*) AS total, count(*) FILTER (hit) AS n,
       n / total AS rate
FROM (SELECT 'no_session_id', event_date, session_id IS NULL FROM web_events
      WHERE host = 'www.example.com' AND event_name = 'page_view'
      UNION ALL SELECT 'campaign_id', week_start, campaign_id <> '' FROM click_sessions
      UNION ALL SELECT 'lead_utm', submitted_at, utm_source <> '' FROM leads
      UNION ALL SELECT 'lead_visitor_id', submitted_at, visitor_id <> '' FROM leads) facts(measure, happened, hit)
GROUP BY measure, week_start
