-- Pairs of routes, a route with itself included, that share a stop.
-- uses: route_stops
SELECT DISTINCT feed_id, a.route_id, b.route_id AS onward
FROM route_stops a JOIN route_stops b USING (feed_id, stop_id)
