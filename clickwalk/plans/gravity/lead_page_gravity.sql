-- uses: chain_solutions
SELECT scope, lens, page, visits, gravity, pageviews_left, seconds_left
FROM chain_solutions WHERE lens IN ('fate', 'event') AND kappa = 2
