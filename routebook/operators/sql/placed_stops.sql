-- Stops with a usable position, in radians.
-- uses: latest_stops
SELECT feed_id, stop_id, stop_name, radians(stop_lat) AS lat, radians(stop_lon) AS lon
FROM latest_stops
WHERE isfinite(stop_lat) AND isfinite(stop_lon)
  AND abs(stop_lat) <= 90 AND abs(stop_lon) <= 180 AND NOT (stop_lat = 0 AND stop_lon = 0)
