-- uses: site_routes, reported_channels, signup_domain_split, weekly_kpis
WITH facts(metric, source, happened, amount) AS (
    SELECT 'sessions', origin, start_date, 1 FROM site_routes
    UNION ALL SELECT 'form_reach', origin, start_date, 1 FROM site_routes WHERE paths[-1] = '/gate'
    UNION ALL SELECT 'leads', reported, week_start, 1 FROM reported_channels
    UNION ALL SELECT 'icp_leads', reported, week_start, 1 FROM reported_channels WHERE is_icp
    UNION ALL SELECT 'icp_bookings', reported, week_start, 1 FROM reported_channels WHERE is_icp AND booked
    UNION ALL SELECT 'signups', unnest(['business', 'free_mail', 'no_domain']), week_start,
                     unnest([business, free_mail, no_domain]) FROM signup_domain_split
), counts AS (
    SELECT metric, source, date_trunc('week', happened)::DATE AS week_start, sum(amount) AS amount FROM facts GROUP BY ALL
), weeks AS (
    SELECT metric, unnest(generate_series(min(week_start), max(last_week), INTERVAL 7 DAY))::DATE AS week_start
    FROM weekly_kpis, (SELECT date_trunc('week', max(loaded_at))::DATE - 7 AS last_week FROM web_events)
    WHERE metric IN ('sessions', 'form_reach', 'leads', 'icp_leads', 'icp_bookings', 'signups') GROUP BY metric
), grid AS (
    SELECT *, unnest(CASE WHEN metric = 'signups' THEN ['business', 'free_mail', 'no_domain']
                          WHEN metric IN ('sessions', 'form_reach')
                          THEN ['google ads', 'chatgpt', 'google organic', 'linkedin', 'direct / untagged', 'other referral']
                          ELSE ['google', 'chatgpt', 'recommendation', 'other / unlisted'] END) AS source
    FROM weeks
), series AS (
    SELECT metric, source, week_start, coalesce(amount, 0)::BIGINT AS n
    FROM grid LEFT JOIN counts USING (metric, source, week_start)
)
SELECT *, lag(n, 1, 0) OVER (PARTITION BY metric, source ORDER BY week_start) AS previous_n, n - previous_n AS delta,
       n / nullif(sum(n) OVER (PARTITION BY metric, week_start), 0) AS share
FROM series
