-- The email domains from which a lead has come.
SELECT DISTINCT split(lower(regexp_replace(email, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')), '@')[-1] AS company
FROM leads WHERE contains(email, '@')
