-- uses: click_sessions
SELECT week_start, campaign, sum(clicks)::BIGINT AS ad_clicks, sum(visits)::BIGINT AS sessions,
       sum(clicks) / nullif(sum(visits), 0) AS ratio
FROM (SELECT date_trunc('week', stat_date)::DATE, campaign_id::TEXT, coalesce(ad_clicks, 0), 0 FROM campaign_stats
      UNION ALL SELECT week_start, coalesce(campaign_id, '(untagged)'), 0, 1 FROM click_sessions
) sides(week_start, campaign, clicks, visits)
GROUP BY ALL
