-- Every view with its node in the page graph, the next view's node and its session's origin and end state.
-- uses: site_pageviews, site_routes
WITH named AS (SELECT path FROM site_pageviews GROUP BY path ORDER BY count(*) DESC, path LIMIT 60),
nodes AS (
    SELECT *, if(path = '/', 'homepage', if(path = '/gate' OR path IN (FROM named), path, '(other site pages)')) AS node
    FROM site_pageviews
), ends AS (
    SELECT visitor_id, session_id, origin, if(paths[-1] = '/gate', '__BOOKED__', '__LOST__') AS end_state
    FROM site_routes
)
SELECT *, lead(node) OVER (PARTITION BY visitor_id, session_id ORDER BY view_no) AS next_node
FROM nodes JOIN ends USING (visitor_id, session_id)
