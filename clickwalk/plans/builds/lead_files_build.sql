-- uses: classified_leads
WITH known AS (
    SELECT * REPLACE (lower(regexp_replace(email, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS email)
    FROM classified_leads WHERE is_icp
), people AS (
    SELECT email, if(kept, 'Meeting Scheduled', if(booked, 'Cancelled', 'Not Scheduled')) AS status, submitted_at
    FROM known QUALIFY row_number() OVER (PARTITION BY email ORDER BY booked DESC, submitted_at DESC, lead_id DESC) = 1
), owners AS (
    SELECT visitor_id, email FROM known WHERE email <> '' AND visitor_id <> ''
    QUALIFY row_number() OVER (PARTITION BY visitor_id ORDER BY submitted_at DESC, lead_id DESC) = 1
), views AS (
    SELECT email, visitor_id || '|' || session_id AS session_key, ts,
           if(host = 'www.example.com',
              coalesce(nullif(regexp_replace(
                  regexp_replace(page_path, '^/(es|de|ja|it|el|nl|sv|da|ar|pt)(/|$)', '/'), '/$', ''), ''), '/'),
              host || page_path) AS page
    FROM web_events JOIN owners USING (visitor_id)
    WHERE host IN ('www.example.com', 'dashboard.example.com', 'docs.example.com') AND event_name = 'page_view'
      AND session_id IS NOT NULL AND page_path IS NOT NULL
)
SELECT email, session_key, row_number() OVER w AS view_no, strftime(ts, '%Y-%m-%d %H:%M:%S') AS ts_utc, page,
       least(coalesce(date_diff('second', ts, lead(ts) OVER w), 0), 1800) AS dwell_s, status, submitted_at
FROM views JOIN people USING (email)
WINDOW w AS (PARTITION BY session_key ORDER BY ts, page)
