-- uses: chain_solutions
SELECT scope AS channel, page, visits, base_rate, gravity FROM chain_solutions WHERE lens = 'channel'
