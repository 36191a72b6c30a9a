-- uses: parsed_visits, lead_companies
SELECT company, count(*) AS visits, max(employees) AS employees, sum(seconds_on_site)::BIGINT AS total_seconds,
       max(visited_at) AS last_visit
FROM parsed_visits ANTI JOIN lead_companies USING (company)
WHERE stage_reached = 3 AND company IS NOT NULL
GROUP BY company
