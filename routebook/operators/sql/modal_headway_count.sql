-- uses: route_metrics
SELECT feed_id, route_id, interval_count FROM route_metrics
