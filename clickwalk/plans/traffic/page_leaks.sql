-- uses: session_steps
WITH steps AS (
    SELECT *, (visitor_id, session_id) AS visit, step = steps_total AND path <> '/gate' AS leaves,
           bool_or(path = '/gate') OVER (PARTITION BY visitor_id, session_id ORDER BY step
                                         ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS form_ahead
    FROM session_steps
)
SELECT path, count(DISTINCT visit) AS sessions, count(*) FILTER (step = 1) AS entries,
       count(*) FILTER (steps_total = 1) AS bounces, count(*) FILTER (leaves) AS exits,
       exits / sessions AS exit_rate, count(DISTINCT visit) FILTER (form_ahead) AS on_to_form
FROM steps GROUP BY path
