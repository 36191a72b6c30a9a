-- uses: classified_leads
WITH answers AS (
    SELECT unnest(['heard_about', 'utm_source', 'industry', 'locale']) AS dimension,
           unnest([heard_about, utm_source, industry, locale]) AS label, unnest([8, 8, 15, NULL]) AS top, booked
    FROM classified_leads WHERE is_icp
    UNION ALL SELECT 'routing_team', if(routing_team <> '', routing_team, 'unknown'), NULL, booked FROM classified_leads
)
SELECT dimension, label, count(*) AS n, count(*) FILTER (booked) AS booked,
       n / sum(n) OVER (PARTITION BY dimension) AS share,
       row_number() OVER (PARTITION BY dimension ORDER BY n DESC, label)::INT AS place
FROM answers WHERE label <> '' GROUP BY dimension, label, top
QUALIFY top IS NULL OR place <= top
