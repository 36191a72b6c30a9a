-- uses: all_page_views, session_origins, lead_journeys, classified_leads
WITH organic AS (
    SELECT visitor_id, session_id, first(path ORDER BY ts, path) AS landing_path
    FROM all_page_views JOIN session_origins USING (visitor_id, session_id)
    WHERE origin = 'google organic' GROUP BY ALL
)
SELECT organic.landing_path, count(DISTINCT (organic.visitor_id, organic.session_id)) AS sessions,
       count(lead_id) AS routed, count(*) FILTER (is_icp) AS icp, count(*) FILTER (is_icp AND booked) AS icp_booked,
       icp / count(DISTINCT (organic.visitor_id, organic.session_id)) AS icp_per_session,
       rank() OVER (ORDER BY icp DESC)::INT AS place
FROM organic LEFT JOIN lead_journeys USING (visitor_id, session_id) LEFT JOIN classified_leads USING (lead_id)
GROUP BY organic.landing_path
