SELECT feed_id, route_id, route_short_name, transport_type FROM routes
