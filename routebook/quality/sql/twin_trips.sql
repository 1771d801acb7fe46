-- uses: calls
WITH timetables AS (
  SELECT feed_id, trip_id, list((stop_id, arr_time, dep_time) ORDER BY call_no) AS timetable
  FROM calls
  WHERE call_count > 1
  GROUP BY feed_id, trip_id
), listed AS (
  SELECT DISTINCT feed_id, route_id, service_id, trip_id
  FROM trips
  WHERE route_id IS NOT NULL AND service_id IS NOT NULL
)
SELECT listed.*, min(trip_id) OVER twins AS kept_trip_id, count(*) OVER twins AS group_size
FROM listed JOIN timetables USING (feed_id, trip_id)
WINDOW twins AS (PARTITION BY feed_id, route_id, service_id, timetable)
QUALIFY trip_id != kept_trip_id
