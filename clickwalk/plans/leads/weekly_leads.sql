-- uses: classified_leads
SELECT week_start, count(*) AS routed, count(*) FILTER (booked) AS booked, count(*) FILTER (is_icp) AS icp,
       count(*) FILTER (is_icp AND booked) AS icp_booked, avg(booked::INT) FILTER (is_icp) AS icp_booked_rate,
       count(*) FILTER (is_icp AND booked AND has_recording) AS icp_recorded, avg((NOT booked)::INT) AS not_booked_rate,
       count(*) FILTER (calendar_shown AND NOT booked) AS abandoned,
       avg((NOT booked)::INT) FILTER (calendar_shown) AS abandon_rate
FROM classified_leads GROUP BY week_start
