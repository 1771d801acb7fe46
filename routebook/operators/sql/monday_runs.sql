-- uses: monday_trips, trip_measures, minute_bands
SELECT *
FROM monday_trips
LEFT JOIN trip_measures USING (feed_id, trip_id)
LEFT JOIN minute_bands USING (dep_time)
