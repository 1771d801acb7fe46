SELECT *, coalesce(direction_id = 0, false) AS is_outbound FROM trips
