-- uses: site_funnel_rows
SELECT kind, c, src, dst, truncated, count(*) AS n FROM site_funnel_rows GROUP BY ALL
