-- uses: route_metrics
SELECT feed_id, route_id, shape_dist_traveled, shape_dist_traveled_rt FROM route_metrics
