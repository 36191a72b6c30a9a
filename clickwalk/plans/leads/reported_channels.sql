-- Each lead with the channel that it names itself.
-- uses: classified_leads
SELECT *, coalesce(MAP {'google_search': 'google', 'chatgpt': 'chatgpt', 'recommendation': 'recommendation'}
                       [regexp_replace(heard_about, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')],
                   'other / unlisted') AS reported
FROM classified_leads
