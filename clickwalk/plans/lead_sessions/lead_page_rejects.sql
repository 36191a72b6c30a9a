-- uses: lead_views
SELECT line_no, email, session_key, ts_utc, page, dwell_s,
       CASE WHEN (strftime(try_strptime(ts_utc, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = ts_utc) IS NOT TRUE
                THEN 'malformed time'
            WHEN regexp_full_match(coalesce(page, ''), '[\t-\r\x85\pZ]*') THEN 'missing page'
            ELSE 'malformed dwell' END AS reason
FROM journey_pages ANTI JOIN lead_views USING (line_no)
