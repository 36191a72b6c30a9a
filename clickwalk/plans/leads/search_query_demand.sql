-- uses: clicks_by_query, organic_icp_demand
WITH shares AS (
    SELECT *, clicks / nullif(sum(clicks) OVER (PARTITION BY landing_path), 0) AS share FROM clicks_by_query
    UNION ALL
    SELECT '(unknown)', landing_path, 0, 1
    FROM organic_icp_demand ANTI JOIN (FROM clicks_by_query WHERE clicks > 0) USING (landing_path) WHERE routed > 0
), totals AS (
    SELECT query, sum(clicks)::BIGINT AS clicks, count(*) FILTER (shares.clicks > 0) AS pages,
           coalesce(sum(share * routed), 0) AS routed, coalesce(sum(share * icp), 0) AS icp,
           coalesce(sum(share * icp_booked), 0) AS icp_booked
    FROM shares LEFT JOIN organic_icp_demand USING (landing_path) GROUP BY query
)
SELECT *, rank() OVER (ORDER BY round(icp, 12) DESC)::INT AS place
FROM totals
