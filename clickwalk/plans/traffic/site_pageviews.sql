-- uses: all_page_views
SELECT visitor_id, session_id, row_number() OVER w AS view_no, ts, path, lead(path) OVER w AS next_path,
       least(coalesce(date_diff('second', ts, lead(ts) OVER w), 0), 1800) AS dwell_s
FROM all_page_views
WHERE path NOT IN ('/careers', '/about-us')
WINDOW w AS (PARTITION BY visitor_id, session_id ORDER BY ts, path)
