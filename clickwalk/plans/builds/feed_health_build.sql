-- uses: source_freshness, metric_anomalies, capture_rates, submission_reconciliation
WITH clock AS (SELECT max(loaded_at)::DATE AS today, date_trunc('week', today)::DATE - 7 AS monday FROM web_events),
feeds AS (
    SELECT feed, last_day, missing_days FROM source_freshness
    UNION ALL
    SELECT 'search_clicks', max(click_date), max(click_date) - min(click_date) + 1 - count(DISTINCT click_date)
    FROM search_clicks
), rates AS (FROM capture_rates JOIN clock ON week_start = monday),
figures AS (
    SELECT feeds.*, (today - last_day)::INT AS lag_days,
           CASE WHEN today IS NOT NULL AND feed IN ('web_events', 'leads', 'signups') THEN (
               SELECT count(*) FROM metric_anomalies JOIN clock ON metric_date BETWEEN monday AND monday + 6
               WHERE verdict IN ('high', 'low') AND metric = replace(feed, 'web_events', 'pageviews')) END AS anomalies,
           CASE WHEN today IS NOT NULL AND feed = 'leads' THEN (
               SELECT coalesce(max(leaked), 0) FROM submission_reconciliation JOIN clock ON week_start = monday
           ) END AS form_leaks,
           if(feed = 'web_events', (SELECT rate FROM rates WHERE measure = 'no_session_id'), NULL) AS no_session_rate,
           if(feed = 'leads', (SELECT rate FROM rates WHERE measure = 'lead_utm'), NULL) AS utm_rate,
           if(feed = 'leads', (SELECT rate FROM rates WHERE measure = 'lead_visitor_id'), NULL) AS visitor_id_rate
    FROM feeds, clock
)
SELECT *, CASE WHEN lag_days IS NULL OR lag_days > 7 THEN 'red'
               WHEN lag_days > 1 OR anomalies > 0 OR form_leaks > 0 OR no_session_rate > 0.1 THEN 'amber'
               ELSE 'green' END AS health
FROM figures
