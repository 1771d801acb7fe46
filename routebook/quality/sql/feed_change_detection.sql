WITH fetches AS (
  SELECT feed_id, publisher_id,
         lag(feed_id) OVER (PARTITION BY publisher_id ORDER BY fetched_at, feed_id) AS previous_feed_id
  FROM feeds
), sides AS (
  SELECT feed_id AS subject, feed_id, 1 AS sign FROM fetches
  UNION ALL SELECT feed_id, previous_feed_id, -1 FROM fetches
), flags AS (
  SELECT *,
         previous_feed_id IS NULL OR feed_id IN (
           SELECT subject FROM sides JOIN calendar USING (feed_id)
           GROUP BY subject, service_id, monday, tuesday, wednesday, thursday, friday, saturday,
                    sunday, start_date, end_date
           HAVING sum(sign) != 0) AS calendar_changed,
         previous_feed_id IS NULL OR feed_id IN (
           SELECT subject FROM sides JOIN routes USING (feed_id)
           GROUP BY subject, route_id, agency_id, route_short_name, route_long_name, route_type,
                    transport_type
           HAVING sum(sign) != 0) AS routes_changed,
         previous_feed_id IS NULL OR feed_id IN (
           SELECT subject FROM sides JOIN trips USING (feed_id)
           GROUP BY subject, route_id, service_id, trip_id, direction_id, shape_id
           HAVING sum(sign) != 0) AS trips_changed,
         previous_feed_id IS NULL OR feed_id IN (
           SELECT subject FROM sides JOIN stop_times USING (feed_id)
           GROUP BY subject, trip_id, arrival_time, departure_time, stop_id, stop_sequence,
                    if(isfinite(shape_dist_traveled), shape_dist_traveled, NULL)
           HAVING sum(sign) != 0) AS stop_times_changed
  FROM fetches
)
SELECT *, calendar_changed OR routes_changed OR trips_changed OR stop_times_changed AS changed
FROM flags
