-- uses: trip_measures
SELECT feed_id, trip_id, dep_time FROM trip_measures
