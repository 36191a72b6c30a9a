-- uses: chain_solutions
SELECT page, visits, gravity, pageviews_left, seconds_left FROM chain_solutions WHERE lens = 'reach' AND kappa = 2
