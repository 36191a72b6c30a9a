SELECT export_file, count(*) AS records, count(*) >= 10000 AS hit_cap, min(visited_at)::DATE AS first_day,
       max(visited_at)::DATE AS last_day, (last_day - first_day + 1)::INT AS span_days,
       try_cast(regexp_extract(export_file, '\d{4}-\d{2}-\d{2}') AS DATE) AS labelled_start,
       (CASE WHEN first_day > labelled_start THEN first_day - labelled_start
             WHEN first_day <= labelled_start THEN 0 END)::INT AS days_lost
FROM visitor_exports GROUP BY export_file
