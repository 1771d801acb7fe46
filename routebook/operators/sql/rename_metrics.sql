-- uses: trip_speed
SELECT feed_id, trip_id, km AS shape_dist_traveled, run_time AS probeg, speed AS avg_speed
FROM trip_speed
