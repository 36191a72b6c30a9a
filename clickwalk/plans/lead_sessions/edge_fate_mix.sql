-- uses: lead_moves
SELECT page AS src, next_page AS dst, count(*) AS transitions, count(DISTINCT (email, session_key)) AS sessions,
       count(DISTINCT (email, session_key)) FILTER (outcome = 'booked') AS booked_sessions,
       booked_sessions / sessions AS booked_share
FROM lead_moves WHERE scope = 'all' AND next_page IS NOT NULL
GROUP BY page, next_page
