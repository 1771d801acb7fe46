-- uses: trip_measures
SELECT * FROM trips LEFT JOIN trip_measures USING (feed_id, trip_id)
