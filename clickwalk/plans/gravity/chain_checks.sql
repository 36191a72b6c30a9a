-- uses: chain_moves, chain_solutions
SELECT scope, lens, count(*) FILTER (is_entry) AS sessions, sessions AS entries,
       count(*) FILTER (next_page IS NULL) AS absorbed,
       count(*) FILTER (next_page IS NULL AND end_state = '__BOOKED__' AND page <> '/gate') AS booked_off_gate,
       base_rate, avg(gravity) FILTER (is_entry) AS start_gravity, min(gravity) AS min_gravity,
       max(gravity) AS max_gravity, true AS passed
FROM chain_moves JOIN chain_solutions USING (scope, lens, page)
WHERE kappa = 2 GROUP BY scope, lens, base_rate
