-- uses: site_routes, classified_leads, parsed_visits
WITH paid AS (SELECT DISTINCT ON (charge_id) * FROM charges WHERE status = 'succeeded'),
facts(metric, happened, amount) AS (
    SELECT 'sessions', start_date, 1 FROM site_routes
    UNION ALL SELECT 'form_reach', start_date, 1 FROM site_routes WHERE paths[-1] = '/gate'
    UNION ALL SELECT 'chatgpt_sessions', start_date, 1 FROM site_routes WHERE origin = 'chatgpt'
    UNION ALL SELECT 'leads', submitted_at, 1 FROM classified_leads
    UNION ALL SELECT 'icp_leads', submitted_at, 1 FROM classified_leads WHERE is_icp
    UNION ALL SELECT 'icp_bookings', submitted_at, 1 FROM classified_leads WHERE is_icp AND booked
    UNION ALL SELECT 'signups', created_at, 1 FROM signups
    UNION ALL SELECT 'icp_accounts', date_trunc('week', visited_at), count(DISTINCT company) FROM parsed_visits
              WHERE stage_reached = 3 AND company IS NOT NULL AND visited_at IS NOT NULL GROUP BY 2
    UNION ALL SELECT 'charge_cents', ts, amount_cents FROM paid
    UNION ALL SELECT 'new_paying_accounts', min(ts), 1 FROM paid WHERE account_id IS NOT NULL GROUP BY account_id
), totals AS (
    SELECT metric, date_trunc('week', happened)::DATE AS week_start, sum(amount) AS n FROM facts GROUP BY ALL
),
weeks AS (
    SELECT metric, unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS week_start
    FROM totals GROUP BY metric
)
SELECT metric, week_start, coalesce(n, 0)::BIGINT AS n FROM weeks LEFT JOIN totals USING (metric, week_start)
