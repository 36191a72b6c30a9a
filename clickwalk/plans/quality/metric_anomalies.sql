WITH facts(metric, happened) AS (
    SELECT 'pageviews', event_date FROM web_events WHERE host = 'www.example.com' AND event_name = 'page_view'
    UNION ALL SELECT 'leads', submitted_at::DATE FROM leads
    UNION ALL SELECT 'signups', created_at::DATE FROM signups
), calendar AS (
    SELECT metric, unnest(generate_series(min(happened), max(happened), INTERVAL 1 DAY))::DATE AS metric_date
    FROM facts GROUP BY metric
), days AS (
    SELECT calendar.metric, metric_date, count(happened) AS n
    FROM calendar LEFT JOIN facts ON facts.metric = calendar.metric AND happened = metric_date GROUP BY ALL
)
SELECT days.*, if(count(earlier.n) = 4, median(earlier.n), NULL) AS baseline,
       CASE WHEN baseline IS NULL THEN 'no baseline' WHEN days.n > 2 * baseline THEN 'high'
            WHEN 2 * days.n < baseline THEN 'low' ELSE 'normal' END AS verdict
FROM days LEFT JOIN days earlier
    ON earlier.metric = days.metric AND days.metric_date - earlier.metric_date IN (7, 14, 21, 28)
GROUP BY days.metric, days.metric_date, days.n
