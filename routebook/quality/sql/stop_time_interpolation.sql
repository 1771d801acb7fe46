-- uses: calls
WITH timed AS (
  SELECT * FROM calls WHERE arr_time IS NOT NULL OR dep_time IS NOT NULL
), blanks AS (
  SELECT c.feed_id, c.trip_id, c.stop_sequence, c.stop_id,
         coalesce(a.dep_time, a.arr_time) AS t0, coalesce(b.arr_time, b.dep_time) AS t1,
         CASE WHEN a.km <= c.km AND c.km <= b.km AND a.km < b.km
              THEN (c.km - a.km) / (b.km - a.km) END AS by_distance,
         (c.call_no - a.call_no) / (b.call_no - a.call_no) AS by_position
  FROM (SELECT * FROM calls WHERE arr_time IS NULL AND dep_time IS NULL) c
  ASOF LEFT JOIN timed a ON c.feed_id = a.feed_id AND c.trip_id = a.trip_id AND c.call_no > a.call_no
  ASOF LEFT JOIN timed b ON c.feed_id = b.feed_id AND c.trip_id = b.trip_id AND c.call_no < b.call_no
)
SELECT feed_id, trip_id, stop_sequence, stop_id,
       t0 + (t1 - t0) * coalesce(by_distance, by_position) AS minute,
       CASE WHEN by_distance IS NOT NULL THEN 'distance'
            WHEN by_position IS NOT NULL THEN 'position'
            ELSE 'none' END AS basis
FROM blanks
