-- uses: monday_trips, stop_distances
WITH visits AS (
  SELECT feed_id, stop_id AS near_stop_id, trip_id, route_id
  FROM monday_trips JOIN stop_times USING (feed_id, trip_id)
)
SELECT feed_id, stop_id, count(DISTINCT near_stop_id) AS nearby_stops,
       count(DISTINCT trip_id) AS trips, count(DISTINCT route_id) AS routes
FROM stop_distances LEFT JOIN visits USING (feed_id, near_stop_id)
WHERE metres <= 300
GROUP BY feed_id, stop_id
