-- uses: calls
SELECT a.feed_id, a.trip_id, a.stop_id AS from_stop_id, b.stop_id AS to_stop_id,
       b.arr_time - a.dep_time AS leg_minutes, b.km - a.km AS leg_km
FROM calls a
JOIN calls b ON a.feed_id = b.feed_id AND a.trip_id = b.trip_id AND a.call_no + 1 = b.call_no
