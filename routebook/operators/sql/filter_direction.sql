SELECT * FROM trips WHERE direction_id = 0
