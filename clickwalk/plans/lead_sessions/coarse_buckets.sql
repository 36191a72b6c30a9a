-- The tail buckets of the lead and export funnels; pages that match none are '(other site pages)'.
SELECT * FROM (VALUES
    ('(other app pages)', NULL, '^dashboard\.'),
    ('(other docs pages)', NULL, '^docs\.'),
    ('(blog & content)', 'blog', '^/(blog|glossary)'),
    ('(landing pages)', 'landing',
     '^/(features|industry|use-cases|comparisons|integrations|partner|app-partner|case-study|solutions|ai-)'),
    ('(careers)', 'careers', '^/careers')
) rules(bucket, content_group, pattern)
