-- uses: site_funnel, paid_funnel, paid_form_funnel, lead_step_funnel, export_funnel
WITH funnels AS (
    SELECT 'site' AS funnel, * FROM site_funnel UNION ALL SELECT 'paid', * FROM paid_funnel
    UNION ALL SELECT 'paid form', * FROM paid_form_funnel UNION ALL SELECT 'leads', * FROM lead_step_funnel
    UNION ALL SELECT 'exports', * FROM export_funnel
)
SELECT funnel, here::INT AS c,
       sum(if(if(here = 0, kind = 'end', kind = 'flow' AND c = here - 1), n, 0))::BIGINT AS inflow,
       sum(if(kind = 'flow' AND c = here, n, 0))::BIGINT AS onward,
       sum(if(kind = 'end' AND c = here, n, 0))::BIGINT AS ended,
       sum(if(kind = 'end' AND c = here AND dst = 'booked', n, 0))::BIGINT AS booked,
       inflow = onward + ended AS balanced
FROM unnest(['site', 'paid', 'paid form', 'leads', 'exports']) names(funnel) LEFT JOIN funnels USING (funnel),
     range(7) positions(here)
GROUP BY funnel, here
