WITH domains AS (
    SELECT date_trunc('week', created_at)::DATE AS week_start,
           regexp_extract(lower(regexp_replace(coalesce(email, ''), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')),
               '@([^@]*)$', 1) AS domain
    FROM signups
)
SELECT week_start, count(*) AS signups, count(*) FILTER (domain <> '' AND NOT free) AS business,
       count(*) FILTER (free) AS free_mail, count(*) FILTER (domain = '') AS no_domain,
       business / count(*) AS business_share
FROM (SELECT *, domain IN ('freemail.example', 'postbox.example', 'inboxly.example', 'mailhut.example') AS free
    FROM domains)
GROUP BY week_start
