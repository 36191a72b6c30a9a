-- uses: site_routes, site_funnel, site_graph
SELECT min(event_date) AS first_day, max(event_date) AS last_day, count(*) AS pageviews,
       (SELECT count(*) FROM site_routes) AS included,
       count(DISTINCT (visitor_id, session_id)) FILTER (visitor_id IS NOT NULL)
           - (SELECT count(*) FROM site_routes) AS excluded,
       (SELECT count(*) FROM site_routes WHERE paths[-1] = '/gate') AS reached_form,
       (SELECT count(*) FROM site_funnel WHERE kind = 'flow') AS flow_rows,
       (SELECT count(*) FROM site_funnel WHERE kind = 'end') AS end_rows,
       (SELECT count(*) FROM site_graph WHERE kind = 'page') AS graph_nodes,
       (SELECT count(*) FROM site_graph WHERE kind = 'edge') AS graph_edges
FROM web_events WHERE host = 'www.example.com' AND event_name = 'page_view' AND session_id IS NOT NULL
