-- uses: trip_measures
SELECT feed_id, trip_id, run_time AS probeg FROM trip_measures
