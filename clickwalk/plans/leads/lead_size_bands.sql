-- The bands are told by the digits themselves, so numbers of any length are safe.
-- uses: classified_leads
WITH bands(band, place, digits) AS (
    VALUES ('1-9', 1, '\d'), ('10-49', 2, '[1-4]\d'), ('50-99', 3, '[5-9]\d'), ('100-499', 4, '[1-4]\d\d'),
           ('500+', 5, '[5-9]\d\d|\d{4,}'), ('unknown', 6, '')
), sizes AS (
    SELECT ltrim(regexp_extract(coalesce(size_text, ''), '\d+'), '0') AS size FROM classified_leads WHERE is_icp
)
SELECT band, place, count(size) AS n FROM bands LEFT JOIN sizes ON regexp_full_match(size, digits) GROUP BY ALL
