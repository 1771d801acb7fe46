-- uses: attach_service_days, trip_measures
SELECT feed_id, trip_id, route_id, service_id, direction_id, monday, saturday,
       km AS shape_dist_traveled, dep_time, run_time AS probeg,
       round_even(km / nullif(run_time, 0) * 60 * 10, 0) / 10 AS avg_speed
FROM attach_service_days LEFT JOIN trip_measures USING (feed_id, trip_id)
