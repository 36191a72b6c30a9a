-- uses: lead_moves, lead_graph_edges
WITH rare AS (
    SELECT scope, page, '(other ' || if(page ^@ 'dashboard.', 'app', if(page ^@ 'docs.', 'docs', 'site'))
           || ' pages)' AS node
    FROM lead_moves WHERE page <> '/gate' GROUP BY scope, page HAVING count(*) < 8
)
SELECT edges.scope, coalesce(tail.node, edges.src) AS src, coalesce(head.node, edges.dst) AS dst,
       sum(n)::BIGINT AS n, count(*) AS merged_edges
FROM lead_graph_edges edges
LEFT JOIN rare tail ON tail.scope = edges.scope AND tail.page = edges.src
LEFT JOIN rare head ON head.scope = edges.scope AND head.page = edges.dst
WHERE kind = 'edge'
GROUP BY ALL
