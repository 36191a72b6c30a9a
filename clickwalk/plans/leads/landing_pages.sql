-- uses: classified_leads, lead_journeys
SELECT landing_path, count(*) AS n, count(*) FILTER (booked) AS booked,
       row_number() OVER (ORDER BY n DESC, landing_path)::INT AS place
FROM lead_journeys JOIN classified_leads USING (lead_id) WHERE is_icp
GROUP BY landing_path QUALIFY place <= 20
