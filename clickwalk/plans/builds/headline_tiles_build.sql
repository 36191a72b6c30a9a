-- uses: weekly_kpis
WITH tiles AS (
    SELECT unnest(['sessions', 'form_reach', 'chatgpt_sessions', 'leads', 'icp_leads', 'icp_bookings', 'signups',
                   'icp_accounts', 'charge_cents', 'new_paying_accounts']) AS metric,
           date_trunc('week', max(loaded_at))::DATE - 7 AS week_start
    FROM web_events
)
SELECT metric, tiles.week_start, sum(if(kpi.week_start = tiles.week_start, n, 0))::BIGINT AS current_n,
       sum(if(kpi.week_start = tiles.week_start - 7, n, 0))::BIGINT AS previous_n,
       current_n - previous_n AS delta, delta / nullif(previous_n, 0) AS delta_rate
FROM tiles LEFT JOIN weekly_kpis kpi USING (metric) GROUP BY metric, tiles.week_start
