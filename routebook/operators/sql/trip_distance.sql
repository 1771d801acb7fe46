-- uses: trip_measures
SELECT feed_id, trip_id, km AS shape_dist_traveled FROM trip_measures
