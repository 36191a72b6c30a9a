-- uses: paid_sessions_table, campaign_spend, site_routes, lead_journeys
WITH paid AS (SELECT visitor_id, session_id, coalesce(label, origin) AS label FROM paid_sessions_table),
facts(label, spend, sessions, reached, routed, booked) AS (
    SELECT label, spend, 0, 0, 0, 0 FROM campaign_spend
    UNION ALL SELECT label, 0, 1, if(paths && ['/gate', '/thanks'], 1, 0), 0, 0
              FROM paid LEFT JOIN site_routes USING (visitor_id, session_id)
    UNION ALL SELECT label, 0, 0, 0, 1, if(booked, 1, 0)
              FROM paid JOIN lead_journeys USING (visitor_id, session_id) JOIN leads USING (lead_id)
)
SELECT label, sum(spend)::BIGINT AS spend, sum(sessions)::BIGINT AS sessions, sum(reached)::BIGINT AS reached,
       sum(routed)::BIGINT AS routed, sum(booked)::BIGINT AS booked,
       sum(spend) / nullif(sum(booked), 0) AS cost_per_booking
FROM facts GROUP BY label
