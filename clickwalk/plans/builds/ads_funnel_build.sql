-- uses: paid_extent, ads_full_funnel, campaign_spend, click_session_reconciliation
WITH totals AS (
    SELECT count(*) AS campaigns, coalesce(sum(COLUMNS('^(spend|sessions|reached|routed|booked)$')), 0)::BIGINT AS "\1",
           coalesce(sum(spend) FILTER (booked = 0), 0)::BIGINT AS unbooked_spend
    FROM ads_full_funnel
)
SELECT first_day, last_day, spend_through, if(last_day < spend_through, 0, last_day - spend_through)::INT AS stale_days,
       campaigns, spend, (SELECT coalesce(sum(ad_clicks), 0)::BIGINT FROM campaign_spend) AS ad_clicks,
       sessions, reached, routed, booked, unbooked_spend, spend / nullif(booked, 0) AS cost_per_booking,
       (SELECT count(*) FROM click_session_reconciliation) AS reconciliation_rows
FROM paid_extent, totals, (SELECT max(stat_date) AS spend_through FROM campaign_stats)
