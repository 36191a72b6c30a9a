-- Both paid funnels, told apart by variant.
-- uses: paid_sessions_table, site_pageviews, tail_buckets
WITH views AS (
    SELECT *, min(ts) FILTER (path = '/thanks') OVER (PARTITION BY visitor_id, session_id) AS confirmed_at
    FROM site_pageviews JOIN paid_sessions_table USING (visitor_id, session_id)
    QUALIFY ts < coalesce(confirmed_at, 'infinity')
), routes AS (
    SELECT visitor_id, session_id, origin, confirmed_at IS NOT NULL AS confirmed, list(path ORDER BY view_no) AS seen
    FROM views GROUP BY ALL
), steps AS (
    SELECT * EXCLUDE (seen, paths), generate_subscripts(paths, 1) AS step, unnest(paths) AS path
    FROM (SELECT *, list_filter(seen, lambda path, i: i = 1 OR path <> seen[i - 1]) AS paths FROM routes)
    JOIN (VALUES ('all'), ('form')) variants(variant) ON variant = 'all' OR confirmed OR '/gate' IN seen
), named AS (
    SELECT variant, path, row_number() OVER (PARTITION BY variant ORDER BY count(*) DESC, path) AS place,
           if(path = '/', 'homepage', if(path = '/gate' OR place <= 12, path, bucket)) AS node
    FROM steps JOIN tail_buckets USING (path) GROUP BY variant, path, bucket
), lines AS (
    SELECT variant, count(*) AS steps_total,
           [origin] || list(node ORDER BY step)[:6] || [if(confirmed, 'booked', 'exit')] AS line
    FROM steps JOIN named USING (variant, path) GROUP BY variant, visitor_id, session_id, origin, confirmed
)
SELECT variant, if(c = len(line) - 2, 'end', 'flow') AS kind, c::INT AS c, line[c + 1] AS src, line[c + 2] AS dst,
       c = 6 AND steps_total > 6 AS truncated, count(*) AS n
FROM lines, unnest(range(len(line) - 1)) positions(c)
GROUP BY ALL
