-- uses: classified_leads
SELECT week_start, count(DISTINCT met.lead_id) AS meetings, count(DISTINCT met.lead_id) FILTER (kept) AS kept,
       count(DISTINCT deal.lead_id) AS with_deal, count(deal_id) AS deals, count(*) FILTER (deal_stage = 'won') AS won,
       count(*) FILTER (deal_stage = 'lost') AS lost, with_deal / meetings AS deal_rate
FROM classified_leads met LEFT JOIN deals deal ON deal.lead_id = met.lead_id AND created_at >= submitted_at
WHERE booked GROUP BY week_start
