-- uses: session_steps, site_routes
WITH converting AS (SELECT visitor_id, session_id, paths[1] AS entry FROM site_routes WHERE paths[-1] = '/gate'),
bridges AS (
    SELECT path, steps_total - max(step) AS steps_to_end
    FROM session_steps JOIN converting USING (visitor_id, session_id)
    WHERE step NOT IN (1, steps_total)
    GROUP BY visitor_id, session_id, steps_total, path
)
SELECT path, count(*) AS bridged, (SELECT count(*) FROM converting WHERE entry = path) AS entered,
       count(*) / (SELECT count(*) FROM converting) AS bridge_share, avg(steps_to_end) AS mean_steps_to_end
FROM bridges GROUP BY path
