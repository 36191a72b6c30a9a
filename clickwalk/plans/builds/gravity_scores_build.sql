-- uses: chain_moves, chain_solutions
WITH scores AS (SELECT *, visits >= 8 AND page <> '/gate' AS is_ranked FROM chain_solutions WHERE kappa = 2),
starts AS (
    SELECT scope, lens, count(*) AS sessions, base_rate, avg(gravity) AS start_gravity,
           avg(pageviews_left) AS start_pageviews, avg(seconds_left) AS start_seconds
    FROM chain_moves JOIN scores USING (scope, lens, page) WHERE is_entry GROUP BY ALL
), totals AS (
    SELECT scope, lens, count(*) AS pages,
           count(*) FILTER (regexp_matches(page, '[[:alnum:]](@|%40)[[:alnum:]]|item_[[:xdigit:]]')) AS flagged,
           count(*) FILTER (is_ranked) AS ranked, max(gravity) FILTER (is_ranked) AS top_gravity,
           min(gravity) FILTER (is_ranked) AS bottom_gravity
    FROM scores GROUP BY ALL
)
FROM starts JOIN totals USING (scope, lens)
