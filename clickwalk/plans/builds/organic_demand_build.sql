-- uses: clicks_by_query, organic_icp_demand
WITH pages AS (
    SELECT landing_path, coalesce(sum(clicks), 0)::BIGINT AS clicks,
           coalesce(sum(clicks) FILTER (query = '(unknown)'), 0)::BIGINT AS unknown_clicks,
           count(*) FILTER (query <> '(unknown)' AND clicks > 0) AS queries,
           first(query ORDER BY clicks DESC, query) FILTER (query <> '(unknown)' AND clicks > 0) AS top_query,
           coalesce(max(sessions), 0) AS sessions, coalesce(max(icp), 0) AS icp, coalesce(max(icp_booked), 0) AS icp_booked
    FROM clicks_by_query FULL JOIN organic_icp_demand USING (landing_path) GROUP BY 1
)
SELECT *, rank() OVER (ORDER BY icp DESC)::INT AS place FROM pages
