-- One row per lead session with the lists of its pages and dwell times.
-- uses: lead_views
SELECT email, session_key, outcome, origin AS channel, min(ts) AS started_at,
       list(page ORDER BY ts, line_no) AS pages, list(dwell_s ORDER BY ts, line_no) AS dwells,
       if(bool_or(prop = 'www'), 'www', if(bool_and(prop = 'dashboard'), 'pure app', 'docs, no site')) AS inclusion,
       if(first(prop ORDER BY ts, line_no) = 'dashboard', 'app dashboard', origin) AS origin
FROM lead_views GROUP BY email, session_key, outcome, origin
