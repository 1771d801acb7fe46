-- uses: route_volumes, weekday_trip_report, monday_trips, distinct_trip_routes
WITH directions AS (
  SELECT feed_id, route_id, count(*) AS running, count(*) FILTER (direction_id IN (0, 1)) AS directed
  FROM monday_trips
  GROUP BY feed_id, route_id
)
SELECT v.feed_id, v.route_id, total AS weekday_total, volume AS volume_total,
       CASE WHEN used.route_id IS NULL THEN 'no_trips' WHEN total IS NULL THEN 'minibus' END AS left_out,
       coalesce(running - directed, 0) AS undirected,
       volume - coalesce(directed, 0) AS calendar_excess
FROM route_volumes v
LEFT JOIN weekday_trip_report USING (feed_id, route_id)
LEFT JOIN distinct_trip_routes used USING (feed_id, route_id)
LEFT JOIN directions USING (feed_id, route_id)
WHERE total IS DISTINCT FROM volume
