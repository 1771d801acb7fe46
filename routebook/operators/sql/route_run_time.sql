-- uses: route_metrics
SELECT feed_id, route_id, probeg, probeg_rt FROM route_metrics
