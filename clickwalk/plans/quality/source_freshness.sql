WITH feeds(feed, days) AS (
    SELECT 'web_events', list(event_date) FROM web_events
    UNION ALL SELECT 'campaign_stats', list(stat_date) FROM campaign_stats
    UNION ALL SELECT 'visitor_exports', list(visited_at::DATE) FROM visitor_exports
    UNION ALL SELECT 'leads', list(submitted_at::DATE) FROM leads
    UNION ALL SELECT 'deals', list(created_at::DATE) FROM deals
    UNION ALL SELECT 'sales_calls', list(held_at::DATE) FROM sales_calls
    UNION ALL SELECT 'signups', list(created_at::DATE) FROM signups
    UNION ALL SELECT 'charges', list(ts::DATE) FROM charges
    UNION ALL SELECT 'product_usage', list(usage_date) FROM product_usage
)
SELECT feed, coalesce(len(days), 0) AS records, list_min(days) AS first_day, list_max(days) AS last_day,
       last_day - first_day + 1 - len(list_distinct(days)) AS missing_days, (today - last_day)::INT AS lag_days,
       if(lag_days <= 1, 'green', if(lag_days <= 7, 'amber', 'red')) AS health
FROM feeds, (SELECT max(loaded_at)::DATE AS today FROM web_events)
