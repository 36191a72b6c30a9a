-- uses: parsed_visits, coarse_buckets
WITH steps AS (
    SELECT visit, origin, list_position(paths, '/thanks') AS thanks, paths[-1] = '/gate' AS ends_on_form,
           generate_subscripts(paths, 1) AS step, unnest(paths) AS path
    FROM parsed_visits
), named AS (
    SELECT path, row_number() OVER (ORDER BY n DESC, path) AS place,
           if(path = '/', 'homepage',
               if(path = '/gate' OR place <= 12, path, coalesce(bucket, '(other site pages)'))) AS node
    FROM (SELECT path, count(*) AS n FROM steps GROUP BY path) LEFT JOIN coarse_buckets ON regexp_matches(path, pattern)
), lines AS (
    SELECT thanks IS NULL AND count(*) > 6 AS too_long,
           list_concat([origin], (list(node ORDER BY step) FILTER (thanks IS NULL OR step < thanks))[:6],
                       [if(thanks IS NOT NULL OR ends_on_form, 'booked', 'exit')]) AS line
    FROM steps JOIN named USING (path) GROUP BY visit, origin, thanks, ends_on_form
)
SELECT if(c = len(line) - 2, 'end', 'flow') AS kind, c::INT AS c, line[c + 1] AS src, line[c + 2] AS dst,
       c = 6 AND too_long AS truncated, count(*) AS n
FROM lines, unnest(range(len(line) - 1)) positions(c)
GROUP BY ALL
