-- uses: route_metrics
SELECT *
FROM (SELECT feed_id, row_no, route_id FROM routes)
LEFT JOIN route_metrics USING (feed_id, route_id)
