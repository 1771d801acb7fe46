-- The starts of directed trips on each typical day, with their headways among that day's trips.
-- uses: day_trips, trip_departure, minute_bands
SELECT feed_id, route_id, direction_id, service_day, dep_time, band,
       dep_time - lag(dep_time) OVER (
         PARTITION BY feed_id, route_id, direction_id, service_day ORDER BY dep_time) AS headway
FROM day_trips JOIN trip_departure USING (feed_id, trip_id) JOIN minute_bands USING (dep_time)
WHERE route_id IS NOT NULL AND direction_id IN (0, 1)
