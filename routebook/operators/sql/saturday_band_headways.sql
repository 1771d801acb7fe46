-- uses: route_metrics
SELECT feed_id, route_id, interval_satmorning, interval_satday, interval_satevening, interval_satnight
FROM route_metrics
