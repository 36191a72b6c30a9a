WITH sourced AS (
    SELECT *, coalesce(nullif(event_source, ''), nullif(traffic_source, '')) AS source
    FROM web_events
    WHERE host = 'www.example.com' AND visitor_id IS NOT NULL AND session_id IS NOT NULL
), ranked AS (
    SELECT *, list_position([click_id <> '', source ILIKE '%chatgpt%', source ILIKE '%google%',
                             source ILIKE '%linkedin%', source IS NULL OR source IN ('(direct)', '(none)'),
                             true], true) AS rule
    FROM sourced
)
SELECT visitor_id, session_id,
       ['google ads', 'chatgpt', 'google organic', 'linkedin', 'direct / untagged', 'other referral']
           [first(rule ORDER BY ts, rule)] AS origin,
       min(event_date) AS start_date
FROM ranked
GROUP BY visitor_id, session_id
