WITH keyed AS (
  SELECT 'calendar' AS table_name, feed_id AS scope_id, service_id AS key_id,
         NULL::INT AS stop_sequence,
         dense_rank() OVER (ORDER BY monday, tuesday, wednesday, thursday, friday, saturday,
                                     sunday, start_date, end_date) AS variant
  FROM calendar
  UNION ALL
  SELECT 'routes', feed_id, route_id, NULL, dense_rank() OVER (
    ORDER BY agency_id, route_short_name, route_long_name, route_type, transport_type)
  FROM routes
  UNION ALL
  SELECT 'trips', feed_id, trip_id, NULL,
         dense_rank() OVER (ORDER BY route_id, service_id, direction_id, shape_id)
  FROM trips
  UNION ALL
  SELECT 'stops', feed_id, stop_id, NULL, dense_rank() OVER (
    ORDER BY stop_name, if(isfinite(stop_lat), stop_lat, NULL), if(isfinite(stop_lon), stop_lon, NULL))
  FROM stops
  UNION ALL
  SELECT 'stop_times', feed_id, trip_id, stop_sequence, dense_rank() OVER (
    ORDER BY arrival_time, departure_time, stop_id,
             if(isfinite(shape_dist_traveled), shape_dist_traveled, NULL))
  FROM stop_times
  WHERE stop_sequence IS NOT NULL
  UNION ALL
  SELECT 'routedata', publisher_id, route_id, NULL, dense_rank() OVER (
    ORDER BY operator, if(isfinite(fare), fare, NULL), vehicle_capacity, remarks)
  FROM routedata
)
SELECT table_name, scope_id, key_id, stop_sequence,
       count(*) AS row_count, count(DISTINCT variant) AS variants
FROM keyed
WHERE key_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
