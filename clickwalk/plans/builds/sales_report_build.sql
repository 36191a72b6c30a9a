-- uses: sales_call_trends, call_stage_gap, meeting_deal_movement
WITH analysed AS (
    SELECT call_id, analysis, date_trunc('week', held_at)::DATE AS week_start FROM sales_calls WHERE analysis IS NOT NULL
), entries AS (
    SELECT *, 'objections' AS topic, unnest(analysis.objections) AS entry FROM analysed
    UNION ALL SELECT *, 'competitors', unnest(analysis.competitors) FROM analysed
    UNION ALL SELECT *, 'feature_gaps', unnest(analysis.feature_gaps) FROM analysed
), labels AS (
    SELECT week_start, topic, lower(regexp_replace(entry, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS label,
           count(DISTINCT call_id) AS n
    FROM entries WHERE label <> '' AND NOT regexp_matches(label, '[[:alnum:]](@|%40)[[:alnum:]]|item_[[:xdigit:]]')
    GROUP BY ALL
), leaders AS (
    SELECT week_start, first(label ORDER BY n DESC, label) FILTER (topic = 'objections') AS top_objection,
           first(label ORDER BY n DESC, label) FILTER (topic = 'competitors') AS top_competitor,
           first(label ORDER BY n DESC, label) FILTER (topic = 'feature_gaps') AS top_feature_gap
    FROM labels GROUP BY week_start
), counts AS (
    SELECT week_start, 1 AS calls FROM analysed
    UNION ALL BY NAME SELECT week_start, 1 AS trend_rows FROM sales_call_trends
    UNION ALL BY NAME SELECT week_start, deals AS judged, overstated FROM call_stage_gap
    UNION ALL BY NAME SELECT week_start, meetings, with_deal, deals, won FROM meeting_deal_movement
), weeks AS (
    SELECT week_start, coalesce(sum(COLUMNS(* EXCLUDE week_start)), 0)::BIGINT FROM counts GROUP BY week_start
)
SELECT week_start, calls, trend_rows, top_objection, top_competitor, top_feature_gap, judged, overstated, meetings,
       with_deal, deals, won
FROM weeks LEFT JOIN leaders USING (week_start)
WHERE week_start < date_trunc('week', greatest(
    (SELECT max(held_at) FROM sales_calls), (SELECT max(submitted_at) FROM leads), (SELECT max(created_at) FROM deals)))
