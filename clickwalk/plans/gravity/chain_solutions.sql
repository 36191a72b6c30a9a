-- All chains under all kappas, by 300 plain Jacobi sweeps. That is plenty unless a session loops for long.
-- The chains per channel have the lens 'channel', and that with last-session credit the lens 'last session'.
-- uses: chain_moves, lead_moves, lead_routes, current_outcomes
WITH RECURSIVE credited AS (
    SELECT email, last(session_key ORDER BY started_at, session_key) AS session_key, '__BOOKED__' AS end_state
    FROM lead_routes JOIN current_outcomes USING (email, outcome)
    WHERE outcome = 'booked' AND started_at <= submitted_at GROUP BY email
), moves AS (
    SELECT scope, lens, unnest([0, 2, 10, 20]) AS kappa, page, next_page, dwell_s, end_state FROM chain_moves
    UNION ALL
    SELECT channel, 'channel', 2, page, next_page, dwell_s, end_state FROM chain_moves
    WHERE scope = 'www' AND lens = 'event'
    UNION ALL
    SELECT scope, 'last session', 2, page, next_page, dwell_s, coalesce(end_state, '__EXIT__')
    FROM lead_moves LEFT JOIN credited USING (email, session_key) WHERE scope = 'all'
), states AS MATERIALIZED (
    SELECT scope, lens, kappa, page, row_number() OVER () AS id, count(*) AS visits, avg(dwell_s) AS w,
           count(*) FILTER (next_page IS NULL AND end_state = '__BOOKED__') AS booked,
           sum(booked) OVER model / sum(count(*) FILTER (next_page IS NULL)) OVER model AS base_rate,
           (booked + kappa * base_rate) / (visits + kappa) AS b
    FROM moves GROUP BY scope, lens, kappa, page WINDOW model AS (PARTITION BY scope, lens, kappa)
), q AS MATERIALIZED (
    SELECT here.id, coalesce(there.id, here.id) AS next_id, here.b, here.w,
           count(next_page) / any_value(here.visits + here.kappa) AS p
    FROM moves JOIN states here USING (scope, lens, kappa, page)
    LEFT JOIN (SELECT scope, lens, kappa, page AS next_page, id FROM states) there USING (scope, lens, kappa, next_page)
    GROUP BY ALL
), sweeps(sweep, id, gravity, pageviews_left, seconds_left) AS (
    SELECT 0, id, b, 1::DOUBLE, w FROM states
    UNION ALL
    SELECT sweep + 1, q.id, b + sum(p * gravity), 1 + sum(p * pageviews_left), w + sum(p * seconds_left)
    FROM q JOIN sweeps ON sweeps.id = q.next_id WHERE sweep < 300 GROUP BY sweep, q.id, b, w
)
SELECT scope, lens, kappa, page, visits, base_rate, gravity, pageviews_left, seconds_left
FROM states JOIN sweeps USING (id) WHERE sweep = 300
