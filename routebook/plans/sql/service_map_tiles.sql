-- uses: placed_stops, latest_stops
WITH tiles AS (
  SELECT feed_id, stop_id, zoom::INT AS zoom,
         floor(2 ** zoom * (if(stop_lon = 180, -180, stop_lon) + 180) / 360)::INT AS tile_x,
         floor(2 ** zoom * (1 - ln(tan(radians(45 + stop_lat / 2))) / pi()) / 2)::INT AS tile_y
  FROM (
    SELECT *, unnest(range(17)) AS zoom
    FROM latest_stops SEMI JOIN placed_stops USING (feed_id, stop_id)
    WHERE abs(stop_lat) <= 85
  )
), visits AS (
  SELECT DISTINCT feed_id, stop_id, trip_id, route_id, monday, saturday
  FROM trips JOIN calendar USING (feed_id, service_id) JOIN stop_times USING (feed_id, trip_id)
  WHERE monday = 1 OR saturday = 1
)
SELECT feed_id, zoom, tile_x, tile_y,
       count(DISTINCT stop_id) AS stops, count(DISTINCT route_id) AS routes,
       count(DISTINCT trip_id) FILTER (monday = 1) AS monday_trips,
       count(DISTINCT trip_id) FILTER (saturday = 1) AS saturday_trips
FROM visits JOIN tiles USING (feed_id, stop_id)
GROUP BY ALL
