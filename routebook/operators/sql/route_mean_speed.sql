-- uses: route_metrics
SELECT feed_id, route_id, avg_speed, avg_speed_sat FROM route_metrics
