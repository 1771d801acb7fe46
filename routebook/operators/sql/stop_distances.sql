-- Haversine distances between a feed's placed stops, itself included, up to about a kilometre.
-- uses: placed_stops
SELECT a.feed_id, a.stop_id, b.stop_id AS near_stop_id,
       2 * 6371000 * asin(least(1, sqrt(
         pow(sin((a.lat - b.lat) / 2), 2)
         + cos(a.lat) * cos(b.lat) * pow(sin((a.lon - b.lon) / 2), 2)))) AS metres
FROM placed_stops a JOIN placed_stops b ON a.feed_id = b.feed_id AND abs(a.lat - b.lat) < 1000 / 6371000
