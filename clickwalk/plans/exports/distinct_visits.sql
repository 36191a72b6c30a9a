-- Every exported visit once.
SELECT visited_at, nullif(company_name, '') AS company_name, nullif(company_domain, '') AS company_domain,
       employees, seconds_on_site, page_count, nullif(pages_viewed, '') AS pages_viewed,
       nullif(utm_params, '') AS utm_params, count(*) AS copies
FROM visitor_exports
WHERE contains(export_file, 'Visitors Export') AND ends_with(export_file, '.csv')
GROUP BY ALL
