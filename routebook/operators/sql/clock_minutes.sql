-- uses: timed_stop_times
SELECT feed_id, trip_id, stop_sequence, stop_id, arr_time, dep_time FROM timed_stop_times
