WITH counts AS (
    SELECT month_start,
           (SELECT count(DISTINCT visitor_id) FROM web_events
            WHERE host = 'www.example.com' AND event_name = 'page_view'
              AND date_trunc('month', event_date) = month_start) AS visitors,
           (SELECT count(*) FROM signups WHERE date_trunc('month', created_at) = month_start) AS signups,
           (SELECT count(*) FROM leads WHERE booked AND date_trunc('month', submitted_at) = month_start) AS bookings
    FROM (SELECT (date_trunc('month', max(event_date)) - to_months(unnest(range(12))))::DATE AS month_start
        FROM web_events)
)
SELECT *, signups / nullif(visitors, 0) AS signup_ratio, bookings / nullif(visitors, 0) AS booking_ratio
FROM counts WHERE month_start IS NOT NULL
