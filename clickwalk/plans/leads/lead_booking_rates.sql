-- uses: classified_leads
SELECT segment, count(lead_id) AS routed, count(*) FILTER (booked) AS booked,
       count(*) FILTER (booked AND NOT kept) AS canceled, count(*) FILTER (kept) AS kept,
       avg(booked::INT) AS booked_rate, avg(kept::INT) AS kept_rate
FROM (VALUES ('all'), ('icp')) segments(segment) LEFT JOIN classified_leads ON segment = 'all' OR is_icp
GROUP BY segment
