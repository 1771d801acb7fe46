-- uses: route_metrics
SELECT feed_id, route_id, "interval" FROM route_metrics
