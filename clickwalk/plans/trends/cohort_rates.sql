-- uses: site_funnel, export_funnel, lead_step_funnel, lead_routes
WITH ends AS (
    SELECT 'all traffic' AS cohort, * FROM site_funnel
    UNION ALL SELECT 'identified', * FROM export_funnel
    UNION ALL SELECT unnest(['lead site sessions', 'lead all sessions']), * FROM lead_step_funnel
), counts AS (
    SELECT cohort,
           if(cohort = 'lead all sessions', (SELECT count(*) FROM lead_routes),
               coalesce(sum(n), 0))::BIGINT AS sessions,
           coalesce(sum(n) FILTER (dst = 'booked'), 0)::BIGINT AS converted
    FROM unnest(['all traffic', 'identified', 'lead site sessions', 'lead all sessions']) cohorts(cohort)
    LEFT JOIN (FROM ends WHERE kind = 'end') USING (cohort) GROUP BY cohort
)
SELECT *, converted / nullif(sessions, 0) AS rate,
       rate / nullif(max(rate) FILTER (cohort = 'all traffic') OVER (), 0) AS multiple
FROM counts
