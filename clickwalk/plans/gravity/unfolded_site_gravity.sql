-- uses: site_pageviews
WITH RECURSIVE states AS (
    SELECT path, count(*) AS visits,
           (count(*) FILTER (next_path IS NULL AND path = '/gate')
            + 2 * (SELECT avg((path = '/gate')::INT) FROM site_pageviews WHERE next_path IS NULL)) / (visits + 2) AS b
    FROM site_pageviews GROUP BY path
), q AS MATERIALIZED (
    SELECT path, visits, b, coalesce(next_path, path) AS target, count(next_path) / (visits + 2) AS p
    FROM site_pageviews JOIN states USING (path) GROUP BY path, visits, b, target
), sweeps(sweep, path, visits, gravity, pageviews_left) AS (
    SELECT 0, path, visits, b, 1::DOUBLE FROM states
    UNION ALL
    SELECT sweep + 1, q.path, q.visits, b + sum(p * gravity), 1 + sum(p * pageviews_left)
    FROM q JOIN sweeps ON sweeps.path = q.target WHERE sweep < 200 GROUP BY sweep, q.path, q.visits, b
)
SELECT * EXCLUDE (sweep) FROM sweeps WHERE sweep = 200
