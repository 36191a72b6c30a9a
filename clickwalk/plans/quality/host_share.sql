SELECT if(host <> '', host, '(none)') AS host, count(*) AS pageviews, pageviews / sum(pageviews) OVER () AS share,
       count(DISTINCT visitor_id) AS visitors
FROM web_events WHERE event_name = 'page_view' GROUP BY 1
