-- The exported visits with their company, stage, channel, viewed paths and steps.
-- uses: distinct_visits
WITH pieces AS (
    SELECT *, [regexp_replace(piece, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
               FOR piece IN split(coalesce(pages_viewed, ''), ',')] AS urls,
           ltrim(regexp_replace(utm_params, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '?') AS tags
    FROM distinct_visits
), viewed AS (
    SELECT *, lower(regexp_extract(tags, 'utm_source=([^,&]+)', 1)) AS source,
           ['/' || regexp_extract(url, '(?s)\.com/?([^?#]*?)/?(?:[?#].*)?$', 1) FOR url IN urls
            IF regexp_matches(url, '^[A-Za-z][A-Za-z0-9+.-]*://www\.example\.com([/?#]|$)')] AS views
    FROM pieces
)
SELECT * EXCLUDE (urls, tags, source), row_number() OVER () AS visit,
       nullif(lower(regexp_replace(company_domain, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')), '') AS company,
       if(seconds_on_site >= 60 AND page_count >= 3, if(employees >= 251, 3, 2), 1) AS stage_reached,
       list_filter(views, lambda path, i: i = 1 OR path <> views[i - 1]) AS paths,
       ['untagged / direct', 'google ads', 'google organic', 'chatgpt', 'linkedin', 'email', 'other tagged'][
           list_position([coalesce(tags, '') = '', source = 'adwords', source ^@ 'google', source LIKE '%chatgpt%',
                          source LIKE '%linkedin%', source IN ('brevo', 'sendinblue'), true], true)] AS origin
FROM viewed
