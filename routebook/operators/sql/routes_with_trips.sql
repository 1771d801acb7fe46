SELECT * FROM routes SEMI JOIN trips USING (feed_id, route_id)
