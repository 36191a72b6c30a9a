-- uses: chain_moves, chain_solutions
SELECT scope, lens, coalesce(origin, '(all)') AS origin, count(*) AS sessions, avg(gravity) AS predicted,
       avg((end_state = '__BOOKED__')::INT) AS observed
FROM chain_moves JOIN chain_solutions USING (scope, lens, page)
WHERE is_entry AND kappa = 2
GROUP BY scope, lens, ROLLUP (chain_moves.origin)
