-- uses: classified_leads, lead_journeys
SELECT journeys_since, count(lead_id) AS journey_eligible, count(first_ts) AS journey_ok,
       journey_ok / greatest(journey_eligible, 1) AS coverage
FROM (SELECT min(event_date) AS journeys_since FROM web_events)
LEFT JOIN classified_leads ON submitted_on >= journeys_since LEFT JOIN lead_journeys USING (lead_id)
GROUP BY journeys_since
