-- Trip facts with their band and headway.
-- uses: trip_facts, minute_bands
SELECT *,
       CASE WHEN route_id IS NOT NULL AND direction_id IS NOT NULL AND monday IS NOT NULL
            THEN dep_time - lag(dep_time) OVER (
              PARTITION BY feed_id, route_id, direction_id, monday
              ORDER BY dep_time NULLS LAST, trip_id NULLS LAST, saturday NULLS LAST)
       END AS headway
FROM trip_facts LEFT JOIN minute_bands USING (dep_time)
