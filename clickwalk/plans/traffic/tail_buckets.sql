-- The tail bucket of every path.
-- uses: all_page_views
WITH sections(section, pattern) AS (
    VALUES ('blog', '^/(blog|glossary)'), ('comparisons', '^/comparisons/'), ('industry', '^/industry/'),
           ('use cases', '^/use-cases/'), ('features', '^/features/'), ('integrations', '^/integrations'),
           ('partners', '^/(partner|app-partner)'), ('customers', '^/(customers|case-study)'),
           ('solutions', '^/(solutions/|ai-)')
)
SELECT path, '(other ' || coalesce(section, 'pages') || ')' AS bucket
FROM (SELECT DISTINCT path FROM all_page_views) LEFT JOIN sections ON regexp_matches(path, pattern)
