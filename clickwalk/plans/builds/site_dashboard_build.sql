-- uses: site_routes, audience_window_funnels, source_week_over_week
WITH slices AS (
    FROM (VALUES ('all', NULL), ('28 days', 28), ('7 days', 7)) periods(period, span),
         (VALUES ('all'), ('new'), ('returning')) audiences(audience)
), routes AS MATERIALIZED (
    SELECT period, audience, paths
    FROM (SELECT *, row_number() OVER (PARTITION BY visitor_id ORDER BY started_at, session_id) AS nth,
                 (SELECT max(event_date) FROM web_events) - start_date AS age FROM site_routes)
    JOIN slices ON (span IS NULL OR age < span) AND audience IN ('all', if(nth = 1, 'new', 'returning'))
), totals AS (
    SELECT period, audience, count(paths) AS sessions, count(*) FILTER (paths[-1] = '/gate') AS reached,
           count(*) FILTER (len(paths) = 1) AS bounces
    FROM slices LEFT JOIN routes USING (period, audience) GROUP BY ALL
), leaks AS (
    SELECT period, audience, path, count(*) FILTER (path = paths[-1] AND path <> '/gate') AS exits,
           regexp_matches(path, '[[:alnum:]](@|%40)[[:alnum:]]|item_[[:xdigit:]]') AS flagged
    FROM (SELECT *, unnest(list_distinct(paths)) AS path FROM routes) GROUP BY period, audience, path
), funnels AS (
    SELECT period, audience, count(n) AS funnel_rows
    FROM slices LEFT JOIN audience_window_funnels USING (period, audience) GROUP BY ALL
)
SELECT period, audience, sessions, reached, bounces, funnel_rows, count(path) AS leak_paths,
       count(*) FILTER (flagged) AS flagged_paths,
       first(path ORDER BY exits DESC, path) FILTER (NOT flagged AND exits > 0) AS top_leak,
       coalesce(max(exits) FILTER (NOT flagged), 0) AS top_leak_exits,
       (SELECT max(week_start) FROM source_week_over_week) AS last_week
FROM totals JOIN funnels USING (period, audience) LEFT JOIN leaks USING (period, audience)
GROUP BY period, audience, sessions, reached, bounces, funnel_rows
