-- uses: site_pageviews
SELECT visitor_id, count(*) AS views, count(DISTINCT session_id) AS sessions, max(view_no) AS longest_session,
       views / sum(views) OVER () AS share
FROM site_pageviews GROUP BY visitor_id QUALIFY share >= 0.001
