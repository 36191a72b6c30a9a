-- uses: lead_routes, channel_gravity, lead_page_gravity, last_session_gravity, edge_fate_mix
WITH flagged AS (
    SELECT page FROM last_session_gravity WHERE regexp_matches(page, '[[:alnum:]](@|%40)[[:alnum:]]|item_[[:xdigit:]]')
), starts AS (
    SELECT channel, count(*) AS sessions, any_value(own.base_rate) AS base_rate, avg(own.gravity) AS start_gravity,
           avg(pooled.gravity) AS pooled_gravity, avg(credited.gravity) AS last_session_start
    FROM (SELECT channel, pages[1] AS page FROM lead_routes WHERE inclusion = 'www')
    JOIN channel_gravity own USING (channel, page)
    JOIN lead_page_gravity pooled USING (page)
    JOIN last_session_gravity credited USING (page)
    WHERE scope = 'www' AND lens = 'event' GROUP BY channel
), sizes AS (
    SELECT channel, count(*) AS pages, count(*) FILTER (page IN (FROM flagged)) AS flagged
    FROM channel_gravity GROUP BY channel
), totals AS (
    SELECT count(*) AS edges, count(*) FILTER (src IN (FROM flagged) OR dst IN (FROM flagged)) AS flagged_edges,
           coalesce(sum(transitions), 0)::BIGINT AS transitions, coalesce(sum(booked_sessions), 0)::BIGINT AS booked_uses
    FROM edge_fate_mix
)
SELECT channel, sessions, base_rate, pages, flagged, start_gravity, pooled_gravity, last_session_start, totals.*
FROM starts JOIN sizes USING (channel), totals
