-- uses: calls
SELECT feed_id, trip_id, stop_sequence, call_no::INT AS position, stop_id, arr_time, dep_time,
       km AS shape_dist_traveled
FROM calls
