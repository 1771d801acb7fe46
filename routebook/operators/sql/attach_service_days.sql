SELECT trips.*, monday, saturday FROM trips LEFT JOIN calendar USING (feed_id, service_id)
