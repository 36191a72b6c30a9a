-- uses: parsed_visits, lead_companies
SELECT stage, count(visit) AS visits, median(seconds_on_site) AS median_seconds, median(page_count) AS median_pages,
       count(DISTINCT company) AS companies,
       count(DISTINCT company) FILTER (company IN (FROM lead_companies)) AS submitted,
       count(DISTINCT company) FILTER (company NOT IN (FROM lead_companies)) AS never_submitted,
       count(DISTINCT company) FILTER (company NOT IN (FROM lead_companies)) / nullif(companies, 0) AS never_share
FROM (VALUES ('identified', 1), ('engaged', 2), ('enterprise', 3)) stages(stage, needed)
LEFT JOIN parsed_visits ON stage_reached >= needed
GROUP BY stage
