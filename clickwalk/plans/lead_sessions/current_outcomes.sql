-- The outcome and self-reported origin in the last record of every email.
WITH tidy AS (
    SELECT line_no, submitted_at,
           regexp_replace(COLUMNS('email|status|heard_about'), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
    FROM visitor_outcomes
)
SELECT lower(email) AS email, if(status IN ('Meeting Scheduled', 'Cancelled'), 'booked', 'lost') AS outcome,
       coalesce(MAP {'google_search': 'google', 'chatgpt': 'chatgpt', 'recommendation': 'recommendation'}[heard_about],
                'other / unlisted') AS origin,
       submitted_at
FROM tidy WHERE email <> ''
QUALIFY line_no = max(line_no) OVER (PARTITION BY lower(email))
