-- uses: classified_leads, lead_journeys
SELECT count(*) AS n, median(pageviews) AS median_pages, quantile_cont(pageviews, 0.75) AS p75_pages,
       median(sessions) AS median_sessions, median(days_considering) AS median_days_considering,
       avg((sessions > 1)::INT) AS multi_session_share, avg((first_ts::DATE = submitted_on)::INT) AS same_day_share
FROM lead_journeys JOIN classified_leads USING (lead_id) WHERE is_icp
