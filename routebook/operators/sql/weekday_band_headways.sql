-- uses: route_metrics
SELECT feed_id, route_id, interval_morning, interval_day, interval_evening, interval_night
FROM route_metrics
