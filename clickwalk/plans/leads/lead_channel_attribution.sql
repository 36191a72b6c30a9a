-- uses: reported_channels, all_page_views, session_origins, lead_journeys
WITH visited AS (
    SELECT lead_id, session_id, origin, min(ts) AS began
    FROM leads JOIN all_page_views USING (visitor_id) JOIN session_origins USING (visitor_id, session_id)
    WHERE visitor_id <> '' AND ts <= submitted_at GROUP BY ALL
), credits(lead_id, rule, observed, credit) AS (
    SELECT lead_id, 'even', origin, 1 / count(*) OVER (PARTITION BY lead_id) FROM visited
    UNION ALL SELECT lead_id, 'first', first(origin ORDER BY began, session_id), 1 FROM visited GROUP BY lead_id
    UNION ALL SELECT lead_id, 'last', origin, 1 FROM visited JOIN lead_journeys USING (lead_id, session_id)
    UNION ALL SELECT lead_id, unnest(['first', 'last', 'even']), '(no journey)', 1
              FROM leads ANTI JOIN visited USING (lead_id)
)
SELECT rule, reported, observed, sum(credit) AS routed, sum(if(is_icp, credit, 0)) AS icp,
       sum(if(booked, credit, 0)) AS booked
FROM credits JOIN reported_channels USING (lead_id) GROUP BY ALL
