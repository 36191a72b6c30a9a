-- uses: paid_extent, current_campaigns
SELECT coalesce(known.label, 'campaign ' || campaign_id) AS label,
       round(sum(cost_micros) / 1000000)::BIGINT AS spend, coalesce(sum(ad_clicks), 0)::BIGINT AS ad_clicks
FROM campaign_stats JOIN paid_extent ON stat_date BETWEEN first_day AND last_day
LEFT JOIN current_campaigns known USING (campaign_id)
GROUP BY ALL HAVING sum(cost_micros) > 0
