-- uses: site_routes
SELECT depth::INT AS depth, count(paths) AS sessions,
       count(paths) / nullif((SELECT count(*) FROM site_routes), 0) AS share,
       count(paths) FILTER (least(len(paths), 6) = depth) AS stopped
FROM range(1, 7) depths(depth) LEFT JOIN site_routes ON len(paths) >= depth
GROUP BY depth
