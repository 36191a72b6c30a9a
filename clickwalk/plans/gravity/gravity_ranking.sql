-- uses: chain_solutions
SELECT scope, lens, page, visits, gravity, base_rate, gravity / nullif(base_rate, 0) AS multiple,
       100 * (gravity - base_rate) AS points_over_base,
       row_number() OVER (PARTITION BY scope, lens ORDER BY round(gravity, 11) DESC, page)::INT AS place
FROM chain_solutions WHERE lens IN ('fate', 'event', 'reach') AND kappa = 2 AND visits >= 8 AND page <> '/gate'
