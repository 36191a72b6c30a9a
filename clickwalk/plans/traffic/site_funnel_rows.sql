-- The funnel rows that each single session adds. Its line runs from the origin over six nodes to the outcome.
-- uses: site_routes, session_steps
WITH lines AS (
    SELECT visitor_id, session_id, steps_total,
           [origin] || list(node ORDER BY step)[:6] || [if(paths[-1] = '/gate', 'booked', 'exit')] AS line
    FROM site_routes JOIN (FROM session_steps WHERE step <= 6) USING (visitor_id, session_id)
    GROUP BY visitor_id, session_id, steps_total, origin, paths[-1]
)
SELECT visitor_id, session_id, if(c = len(line) - 2, 'end', 'flow') AS kind, c::INT AS c,
       line[c + 1] AS src, line[c + 2] AS dst, c = 6 AND steps_total > 6 AS truncated
FROM lines, unnest(range(len(line) - 1)) positions(c)
