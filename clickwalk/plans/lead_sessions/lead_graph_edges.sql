-- uses: lead_moves
SELECT scope, kind, src, dst, count(*) AS n
FROM (SELECT scope, 'edge', page, coalesce(next_page, '__' || upper(outcome) || '__') FROM lead_moves
      UNION ALL SELECT scope, 'edge', '__START__', page FROM lead_moves WHERE is_entry
      UNION ALL SELECT scope, 'entry', origin, page FROM lead_moves WHERE is_entry) moves(scope, kind, src, dst)
GROUP BY ALL
