SELECT DISTINCT feed_id, route_id, stop_id
FROM trips JOIN stop_times USING (feed_id, trip_id)
WHERE route_id IS NOT NULL AND stop_id IS NOT NULL
