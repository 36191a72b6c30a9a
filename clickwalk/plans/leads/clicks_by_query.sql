-- The search console's clicks per tidied query and normalized path.
SELECT coalesce(nullif(lower(regexp_replace(query, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')), ''),
                '(unknown)') AS query,
       coalesce(nullif(regexp_replace(
           regexp_replace(landing_path, '^/(es|de|ja|it|el|nl|sv|da|ar|pt)(/|$)', '/'), '/$', ''), ''), '/') AS landing_path,
       sum(greatest(clicks, 0))::BIGINT AS clicks
FROM search_clicks WHERE landing_path IS NOT NULL GROUP BY 1, 2
