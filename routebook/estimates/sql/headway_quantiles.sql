-- uses: trip_headways, dedupe_routes
SELECT transport_type, band, n AS headways,
       gaps[(50 * n + 99) // 100] AS p50, gaps[(90 * n + 99) // 100] AS p90, gaps[(99 * n + 99) // 100] AS p99
FROM (
  SELECT transport_type, band, count(*) AS n, list(headway ORDER BY headway) AS gaps
  FROM trip_headways LEFT JOIN dedupe_routes USING (feed_id, route_id)
  WHERE monday = 1 AND direction_id = 0 AND headway IS NOT NULL
  GROUP BY transport_type, band
)
