-- uses: classified_leads
SELECT cohort, if(deal_segment <> '', deal_segment, '(no segment)') AS segment, count(*) AS deals,
       count(DISTINCT lead_id) AS contacts, count(*) / sum(count(*)) OVER (PARTITION BY cohort) AS share,
       count(amount_cents) AS with_amount
FROM classified_leads JOIN deals USING (lead_id), (VALUES ('all'), ('27 days')) cohorts(cohort)
WHERE kept AND created_at >= submitted_at
  AND (cohort = 'all' OR submitted_on > (SELECT max(submitted_at)::DATE - 27 FROM leads))
GROUP BY cohort, segment
