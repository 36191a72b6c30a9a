-- uses: chain_moves
WITH moves AS (
    SELECT *, if(lens = 'fate', '__LOST__', '__EXIT__') AS failure,
           count(*) OVER (PARTITION BY scope, lens, page) AS visits,
           avg((end_state = '__BOOKED__')::INT) FILTER (is_entry) OVER (PARTITION BY scope, lens) AS base_rate
    FROM chain_moves WHERE scope <> 'site'
)
SELECT scope, lens, page AS src, dst, count(*) FILTER (dst = coalesce(next_page, end_state)) AS n,
       (n + 2 * CASE dst WHEN '__BOOKED__' THEN base_rate WHEN failure THEN 1 - base_rate ELSE 0 END)
           / (visits + 2) AS probability,
       base_rate
FROM (SELECT *, unnest(list_distinct([coalesce(next_page, end_state), '__BOOKED__', failure])) AS dst FROM moves)
GROUP BY scope, lens, page, dst, failure, visits, base_rate
