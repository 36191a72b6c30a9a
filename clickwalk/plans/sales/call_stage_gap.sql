WITH latest AS (
    SELECT *, ['discovery', 'evaluation', 'proposal', 'contract', 'won'] AS stages,
           list_position(stages, deal_stage) - list_position(stages, analysis.judged_stage) AS lead_over_call
    FROM deals JOIN sales_calls USING (deal_id)
    WHERE deal_stage <> '' AND analysis.judged_stage <> ''
    QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY held_at DESC, call_id DESC) = 1
)
SELECT date_trunc('week', held_at)::DATE AS week_start, if(deal_segment <> '', deal_segment, '(no segment)') AS segment,
       count(*) AS deals, count(*) FILTER (deal_stage = analysis.judged_stage) AS agreeing,
       count(*) FILTER (lead_over_call > 0) AS overstated, count(*) FILTER (lead_over_call < 0) AS understated,
       count(*) FILTER (lead_over_call IS NULL AND deal_stage <> analysis.judged_stage) AS other
FROM latest GROUP BY ALL
