WITH analysed AS (
    SELECT call_id, analysis, date_trunc('week', held_at)::DATE AS week_start,
           if(deal_segment <> '', deal_segment, '(no segment)') AS segment,
           count(*) OVER (PARTITION BY week_start, segment) AS total
    FROM sales_calls LEFT JOIN deals USING (deal_id) WHERE analysis IS NOT NULL
), entries AS (
    SELECT *, 'objections' AS topic, unnest(analysis.objections) AS entry FROM analysed
    UNION ALL SELECT *, 'competitors', unnest(analysis.competitors) FROM analysed
    UNION ALL SELECT *, 'feature_gaps', unnest(analysis.feature_gaps) FROM analysed
)
SELECT week_start, segment, topic, lower(regexp_replace(entry, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS label,
       count(DISTINCT call_id) AS calls, calls / total AS share,
       row_number() OVER (PARTITION BY week_start, segment, topic ORDER BY calls DESC, label)::INT AS place
FROM entries WHERE label <> '' GROUP BY week_start, segment, topic, label, total QUALIFY place <= 5
