-- uses: site_routes, tail_buckets
WITH steps AS (
    SELECT visitor_id, session_id, generate_subscripts(paths, 1) AS step, len(paths) AS steps_total,
           unnest(paths) AS path
    FROM site_routes
), named AS (SELECT path FROM steps GROUP BY path ORDER BY count(*) DESC, path LIMIT 12)
SELECT steps.*, if(path = '/', 'homepage', if(path = '/gate' OR path IN (FROM named), path, bucket)) AS node
FROM steps JOIN tail_buckets USING (path)
