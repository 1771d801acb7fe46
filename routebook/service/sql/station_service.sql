-- uses: station_clusters, timed_stop_times, monday_trips
SELECT feed_id, station_id, station_name, station_stops,
       count(DISTINCT trip_id) AS trips, count(DISTINCT route_id) AS routes,
       min(dep_time) AS first_departure, max(dep_time) AS last_departure
FROM timed_stop_times
JOIN monday_trips USING (feed_id, trip_id)
JOIN station_clusters USING (feed_id, stop_id)
GROUP BY ALL
