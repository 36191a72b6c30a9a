-- uses: site_pageviews, lead_views
WITH names(feed, name) AS (SELECT 'site', path FROM site_pageviews UNION ALL SELECT 'leads', page FROM lead_views),
tested AS (
    SELECT feed, name, unnest(['email', 'entity id']) AS finding,
           unnest([regexp_matches(name, '[[:alnum:]](@|%40)[[:alnum:]]'),
               regexp_matches(name, 'item_[[:xdigit:]]')]) AS found
    FROM (VALUES ('site'), ('leads')) feeds(feed) LEFT JOIN names USING (feed)
)
SELECT feed, finding, count(DISTINCT name) AS scanned, count(DISTINCT name) FILTER (found) AS flagged,
       count(*) FILTER (found) AS views, flagged = 0 AS clean
FROM tested GROUP BY feed, finding
