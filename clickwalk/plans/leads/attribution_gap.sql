-- uses: classified_leads, site_routes
WITH sides(channel, is_lead, booked) AS (
    SELECT regexp_extract(origin, '^(google|chatgpt|direct / untagged)'), false, NULL FROM site_routes
    WHERE '/gate' IN paths
    UNION ALL
    SELECT MAP {'google_search': 'google', 'chatgpt': 'chatgpt', 'recommendation': 'recommendation'}
               [regexp_replace(heard_about, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')], true, booked
    FROM classified_leads
    WHERE submitted_on BETWEEN (SELECT min(event_date) FROM web_events) AND (SELECT max(event_date) FROM web_events)
)
SELECT if(sides.channel <> '', sides.channel, 'other / unlisted') AS channel,
       count(*) FILTER (NOT is_lead) AS observed, observed / nullif(sum(observed) OVER (), 0) AS observed_share,
       count(*) FILTER (is_lead) AS reported, reported / nullif(sum(reported) OVER (), 0) AS reported_share,
       avg(booked::INT) AS booking_rate
FROM sides GROUP BY 1
