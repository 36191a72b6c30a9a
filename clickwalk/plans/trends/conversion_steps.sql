-- uses: site_funnel, lead_step_funnel
SELECT funnel, dst AS outcome, c AS step, sum(n)::BIGINT AS sessions,
       sum(n * truncated::INT)::BIGINT AS truncated_sessions,
       sessions / sum(sessions) OVER (PARTITION BY funnel, dst) AS share,
       c = first(c) OVER (PARTITION BY funnel, dst ORDER BY sessions DESC, c) AS is_modal
FROM (SELECT 'site' AS funnel, * FROM site_funnel UNION ALL SELECT 'leads', * FROM lead_step_funnel)
WHERE kind = 'end' GROUP BY funnel, dst, c
