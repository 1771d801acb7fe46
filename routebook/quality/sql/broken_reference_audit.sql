WITH sources AS (
  SELECT 'trip_route' AS link, feed_id, route_id AS id FROM trips
  UNION ALL SELECT 'trip_service', feed_id, service_id FROM trips
  UNION ALL SELECT 'trip_times', feed_id, trip_id FROM trips
  UNION ALL SELECT 'time_trip', feed_id, trip_id FROM stop_times
  UNION ALL SELECT 'time_stop', feed_id, stop_id FROM stop_times
  UNION ALL SELECT 'route_trips', feed_id, route_id FROM routes
), targets AS (
  SELECT 'trip_route' AS link, feed_id, route_id AS id FROM routes
  UNION SELECT 'trip_service', feed_id, service_id FROM calendar
  UNION SELECT 'trip_times', feed_id, trip_id FROM stop_times
  UNION SELECT 'time_trip', feed_id, trip_id FROM trips
  UNION SELECT 'time_stop', feed_id, stop_id FROM stops
  UNION SELECT 'route_trips', feed_id, route_id FROM trips
)
SELECT s.feed_id, s.link, count(*) AS source_rows, count(*) - count(s.id) AS null_rows,
       count(s.id) FILTER (t.id IS NULL) AS orphan_rows,
       count(DISTINCT s.id) FILTER (t.id IS NULL) AS orphan_values
FROM sources s LEFT JOIN targets t USING (link, feed_id, id)
GROUP BY s.feed_id, s.link
