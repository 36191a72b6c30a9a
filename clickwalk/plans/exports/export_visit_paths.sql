-- uses: parsed_visits
SELECT visited_at, company_domain, len(paths) AS steps, coalesce(array_to_string(paths, ' > '), '') AS route, origin
FROM parsed_visits
