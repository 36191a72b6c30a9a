-- uses: all_page_views
WITH journeys AS (
    SELECT lead_id, visitor_id, last(session_id ORDER BY ts, session_id) AS session_id, count(*) AS pageviews,
           count(DISTINCT session_id) AS sessions, min(ts) AS first_ts, submitted_at
    FROM leads JOIN all_page_views USING (visitor_id)
    WHERE visitor_id <> '' AND ts <= submitted_at
    GROUP BY lead_id, visitor_id, submitted_at
), landings AS (
    SELECT visitor_id, session_id, first(path ORDER BY ts, path) AS landing_path FROM all_page_views GROUP BY ALL
)
SELECT journeys.* EXCLUDE (submitted_at), landing_path,
       (epoch_us(submitted_at) - epoch_us(first_ts)) / 86400e6 AS days_considering
FROM journeys JOIN landings USING (visitor_id, session_id)
