-- Every view of each of the five models, with the page that follows it and its session's end state.
-- uses: lead_moves, site_graph_views
SELECT scope, lens, channel, origin, is_entry, page, next_page, dwell_s,
       CASE WHEN lens = 'fate' THEN if(outcome = 'booked', '__BOOKED__', '__LOST__')
            WHEN outcome = 'booked' AND last_page = '/gate' THEN '__BOOKED__'
            ELSE if(last_page ^@ 'dashboard.', '__APP__', '__EXIT__') END AS end_state
FROM lead_moves, (VALUES ('fate'), ('event')) lenses(lens)
UNION ALL
SELECT 'site', 'reach', NULL, origin, view_no = 1, node, next_node, dwell_s, end_state FROM site_graph_views
