-- The leads with null flags made false, their ICP verdict, day and week.
SELECT * REPLACE (booked IS TRUE AS booked), booked IS TRUE AND canceled IS NOT TRUE AS kept,
       if(routing_team <> '', routing_team = 'enterprise', company_match OR crm_tier = 'enterprise') IS TRUE AS is_icp,
       submitted_at::DATE AS submitted_on, date_trunc('week', submitted_at)::DATE AS week_start
FROM leads
