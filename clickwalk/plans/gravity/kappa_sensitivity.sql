-- uses: chain_solutions
WITH placed AS (
    SELECT scope, lens, kappa, page, visits, gravity,
           row_number() OVER (PARTITION BY scope, lens, kappa ORDER BY round(gravity, 11) DESC, page)::INT AS place
    FROM chain_solutions WHERE lens IN ('fate', 'event', 'reach') AND visits >= 8
)
SELECT placed.*, placed.place - usual.place AS place_shift
FROM placed JOIN placed usual USING (scope, lens, page) WHERE usual.kappa = 2
