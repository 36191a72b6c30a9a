-- uses: chain_solutions
SELECT page, visits, base_rate, gravity FROM chain_solutions WHERE lens = 'last session'
