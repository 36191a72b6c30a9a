-- uses: paid_funnel_variants, paid_extent, campaign_outcomes, campaign_spend
WITH totals AS (
    SELECT variant, sum(if(c = 0, n, 0))::BIGINT AS included, sum(if(kind = 'end', n, 0))::BIGINT AS ended,
           sum(if(kind = 'end' AND dst = 'booked', n, 0))::BIGINT AS submitted
    FROM (VALUES ('all'), ('form')) variants(variant) LEFT JOIN paid_funnel_variants USING (variant) GROUP BY variant
)
SELECT totals.*, paid_extent.*, (SELECT included FROM totals WHERE variant = 'form') AS form_touched,
       (SELECT coalesce(sum(submitted), 0) FROM campaign_outcomes)::BIGINT - submitted AS confirmation_only,
       (SELECT coalesce(sum(spend), 0) FROM campaign_spend)::BIGINT AS spend
FROM totals, paid_extent
