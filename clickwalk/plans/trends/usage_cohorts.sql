WITH RECURSIVE accounts AS (
    SELECT account_id, coalesce(strftime(created_at, '%Y-%m'), 'unknown') AS cohort,
           date_trunc('week', usage_date)::DATE AS week_start, sum(used_seconds) AS used
    FROM product_usage LEFT JOIN signups USING (account_id) GROUP BY ALL
), calendar AS (
    SELECT cohort, min(week_start) AS first_week,
           unnest(generate_series(min(week_start), (SELECT max(week_start) FROM accounts),
               INTERVAL 7 DAY))::DATE AS week_start
    FROM accounts GROUP BY cohort
), weeks AS MATERIALIZED (
    SELECT cohort, first_week, week_start, count(*) FILTER (used > 0) AS active_accounts, coalesce(sum(used), 0) AS used
    FROM calendar LEFT JOIN accounts USING (cohort, week_start) GROUP BY ALL
), streaks AS (
    SELECT *, 0 AS streak FROM weeks WHERE week_start = first_week
    UNION ALL
    SELECT weeks.*, CASE WHEN weeks.used > streaks.used THEN greatest(streak, 0) + 1
                         WHEN weeks.used < streaks.used THEN least(streak, 0) - 1 ELSE 0 END
    FROM streaks JOIN weeks ON weeks.cohort = streaks.cohort AND weeks.week_start = streaks.week_start + 7
)
SELECT cohort, week_start, active_accounts, used / 60 AS minutes, streak FROM streaks
