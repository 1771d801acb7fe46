WITH timetables AS (
  SELECT feed_id, trip_id, count(*) AS stop_rows,
         list_sort(list((arrival_time, departure_time, stop_id, stop_sequence,
                         if(isfinite(shape_dist_traveled), shape_dist_traveled, NULL)))) AS timetable
  FROM stop_times
  GROUP BY ALL
)
SELECT feed_id, trip_id, publisher_id, stop_rows,
       count(*) OVER (PARTITION BY publisher_id, timetable) AS uses,
       first(feed_id) OVER by_age AS first_feed_id,
       first(trip_id) OVER by_age AS first_trip_id
FROM timetables JOIN feeds USING (feed_id)
WINDOW by_age AS (PARTITION BY publisher_id, timetable ORDER BY fetched_at, feed_id, trip_id NULLS LAST)
