-- uses: lead_moves
SELECT scope, count(*) FILTER (page = '/gate' AND is_entry) AS entries,
       count(*) FILTER (page <> '/gate' AND next_page = '/gate') AS arrivals,
       count(*) FILTER (page = '/gate' AND next_page = '/gate') AS reloads,
       count(*) FILTER (page = '/gate') AS visits,
       count(*) FILTER (is_entry AND last_page = '/gate' AND outcome = 'booked') AS ends_booked,
       count(*) FILTER (is_entry AND last_page = '/gate' AND outcome = 'lost') AS ends_lost,
       ends_booked / nullif(count(*) FILTER (is_entry AND outcome = 'booked'), 0) AS booked_share,
       ends_booked / nullif(ends_lost, 0) AS booked_to_lost
FROM (VALUES ('all'), ('www')) scopes(scope) LEFT JOIN lead_moves USING (scope)
GROUP BY scope
