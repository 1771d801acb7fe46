SELECT DISTINCT feed_id, route_id FROM trips WHERE route_id IS NOT NULL
