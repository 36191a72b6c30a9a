-- The exact counts that the page sketches estimate.
-- uses: site_graph_views
SELECT 'path' AS grain, path AS label, count(*) AS views, count(DISTINCT visitor_id) AS visitors
FROM site_graph_views GROUP BY path
UNION ALL SELECT 'node', node, count(*), count(DISTINCT visitor_id) FROM site_graph_views GROUP BY node
UNION ALL SELECT 'site', '(all)', count(*), count(DISTINCT visitor_id) FROM site_graph_views
