-- The valid lead page records with their visitor's outcome and origin.
-- uses: current_outcomes
WITH tidy AS (
    SELECT line_no, coalesce(session_key, '') AS session_key, try_strptime(ts_utc, '%Y-%m-%d %H:%M:%S') AS ts,
           regexp_replace(coalesce(COLUMNS('email|page|dwell_s'), ''), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
    FROM journey_pages
    WHERE strftime(ts, '%Y-%m-%d %H:%M:%S') = ts_utc AND length(ts_utc) = 19
)
SELECT line_no, lower(tidy.email) AS email, session_key, ts,
       regexp_replace(page, '^(dashboard\.example\.com/items/)item_[0-9a-f]+$', '\1:item') AS page,
       if(page ^@ 'dashboard.', 'dashboard', if(page ^@ 'docs.', 'docs', 'www')) AS prop,
       coalesce(try_cast(dwell_s AS BIGINT), 0) AS dwell_s,
       coalesce(outcome, 'lost') AS outcome, coalesce(origin, 'other / unlisted') AS origin
FROM tidy LEFT JOIN current_outcomes ON current_outcomes.email = lower(tidy.email)
WHERE page <> '' AND regexp_full_match(dwell_s, '([+-]?\d{1,9})?')
