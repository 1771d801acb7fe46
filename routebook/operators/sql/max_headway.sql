-- uses: route_metrics
SELECT feed_id, route_id, interval_max, interval_satmax FROM route_metrics
