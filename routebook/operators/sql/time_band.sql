-- uses: trip_departure, minute_bands
SELECT * FROM trip_departure LEFT JOIN minute_bands USING (dep_time)
