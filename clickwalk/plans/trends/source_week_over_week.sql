-- uses: site_routes
WITH days AS (
    SELECT unnest(generate_series(min(event_date), max(event_date) - 6, INTERVAL 1 DAY))::DATE AS week_start
    FROM web_events
), grid AS (
    SELECT week_start, unnest(['google ads', 'chatgpt', 'google organic', 'linkedin', 'direct / untagged',
                               'other referral', '(all)']) AS origin
    FROM days WHERE isodow(week_start) = 1
), counts AS (
    SELECT week_start, grid.origin, count(paths) AS sessions, count(*) FILTER (paths[-1] = '/gate') AS reached
    FROM grid LEFT JOIN site_routes
        ON date_trunc('week', start_date) = week_start AND grid.origin IN (site_routes.origin, '(all)')
    GROUP BY ALL
)
SELECT counts.*, earlier.sessions AS previous_sessions, earlier.reached AS previous_reached,
       counts.sessions / nullif(earlier.sessions, 0) - 1 AS sessions_change,
       counts.reached / nullif(earlier.reached, 0) - 1 AS reached_change
FROM counts LEFT JOIN counts earlier ON earlier.origin = counts.origin AND earlier.week_start = counts.week_start - 7
