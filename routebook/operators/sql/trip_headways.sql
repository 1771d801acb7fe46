-- uses: spaced_trips
SELECT feed_id, route_id, direction_id, monday, saturday, trip_id, dep_time, band, headway
FROM spaced_trips
