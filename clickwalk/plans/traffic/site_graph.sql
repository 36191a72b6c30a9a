-- uses: site_graph_views
SELECT 'page' AS kind, node AS src, '' AS dst, count(*) AS n, sum(dwell_s)::BIGINT AS dwell_s,
       count(DISTINCT visitor_id) AS visitors, count(*) FILTER (view_no = 1) AS entries,
       count(*) FILTER (end_state = '__BOOKED__') AS visits_booked
FROM site_graph_views GROUP BY node
UNION ALL BY NAME
SELECT kind, src, dst, count(*) AS n
FROM (SELECT 'edge', node, coalesce(next_node, end_state) FROM site_graph_views
      UNION ALL SELECT 'edge', '__START__', node FROM site_graph_views WHERE view_no = 1
      UNION ALL SELECT 'entry', origin, node FROM site_graph_views WHERE view_no = 1) moves(kind, src, dst)
GROUP BY ALL
