-- uses: busy_minutes, dedupe_routes
SELECT feed_id, transport_type, at_minute // 60 AS hour,
       count(*) FILTER (at_minute = dep_time) AS departures,
       count(*) FILTER (at_minute = dep_time OR at_minute % 60 = 0) AS running_trips,
       count(*) AS vehicle_minutes
FROM busy_minutes LEFT JOIN dedupe_routes USING (feed_id, route_id)
GROUP BY ALL
