-- uses: site_graph_views
SELECT page, count(*) AS views, avg(dwell_s) AS mean_s, list_sort(list(dwell_s))[(50 * views + 99) // 100] AS p50_s,
       list_sort(list(dwell_s))[(75 * views + 99) // 100] AS p75_s,
       list_sort(list(dwell_s))[(95 * views + 99) // 100] AS p95_s
FROM (SELECT unnest([node, '(all)']) AS page, dwell_s FROM site_graph_views WHERE next_path IS NOT NULL)
GROUP BY page
