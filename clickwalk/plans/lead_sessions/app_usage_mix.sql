-- Each session is spelled with one letter per view: 'a' for the app and 'o' for any other page.
-- uses: lead_routes
WITH spelled AS (
    SELECT pages[-1] AS last_page, array_to_string([if(page ^@ 'dashboard.', 'a', 'o') FOR page IN pages], '') AS word
    FROM lead_routes
), mixes(mix, pattern) AS (
    VALUES ('pure app', 'a+'), ('never app', 'o+'), ('returns from app', '.*ao.*'), ('enters and stays', 'o+a+')
)
SELECT mix, count(word) AS sessions, count(word) / nullif((SELECT count(*) FROM spelled), 0) AS share,
       count(*) FILTER (word ^@ 'a') AS start_in_app, count(*) FILTER (last_page = '/gate') AS end_on_gate
FROM mixes LEFT JOIN spelled ON regexp_full_match(word, pattern)
GROUP BY mix
