-- uses: classified_leads, journey_coverage
SELECT * FROM (
    SELECT min(submitted_on) AS first_day, max(submitted_on) AS last_day, count(*) AS routed,
           count(*) FILTER (is_icp) AS icp, count(*) FILTER (is_icp AND booked) AS icp_booked,
           count(DISTINCT week_start) AS weeks
    FROM classified_leads
), journey_coverage
