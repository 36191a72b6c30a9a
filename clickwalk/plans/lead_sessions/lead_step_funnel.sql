-- uses: lead_routes, lead_graph_pages
WITH named AS (
    SELECT page, row_number() OVER (ORDER BY visits DESC, page) AS place,
           if(page = '/', 'homepage', if(page = '/gate' OR place <= 12, page, bucket)) AS node
    FROM lead_graph_pages WHERE prop <> 'dashboard'
), sessions AS (
    SELECT *, if(pages[-1] ^@ 'dashboard.', 'app',
               if(pages[-1] = '/gate' AND outcome = 'booked', 'booked', 'exit')) AS ending
    FROM lead_routes WHERE inclusion = 'www'
), views AS (
    SELECT email, session_key, origin, ending, generate_subscripts(pages, 1) AS view_no, unnest(pages) AS page,
           unnest(pages[2:]) AS next_page
    FROM sessions
), lines AS (
    SELECT count(*) AS steps_total, [origin] || list(node ORDER BY view_no)[:6] || [ending] AS line
    FROM views JOIN named USING (page)
    WHERE page IS DISTINCT FROM next_page
    GROUP BY email, session_key, origin, ending
)
SELECT if(c = len(line) - 2, 'end', 'flow') AS kind, c::INT AS c, line[c + 1] AS src, line[c + 2] AS dst,
       c = 6 AND steps_total > 6 AS truncated, count(*) AS n
FROM lines, unnest(range(len(line) - 1)) positions(c)
GROUP BY ALL
