-- The site's usable page views with normalized paths, before any page is excluded.
SELECT visitor_id, session_id, ts,
       coalesce(nullif(regexp_replace(
           regexp_replace(page_path, '^/(es|de|ja|it|el|nl|sv|da|ar|pt)(/|$)', '/'), '/$', ''), ''), '/') AS path
FROM web_events
WHERE host = 'www.example.com' AND event_name = 'page_view'
  AND visitor_id IS NOT NULL AND session_id IS NOT NULL AND page_path IS NOT NULL
