-- uses: running_services
SELECT feed_id, service_date, route_id, count(*) AS trips, count(DISTINCT service_id) AS services
FROM running_services JOIN trips USING (feed_id, service_id)
WHERE route_id IS NOT NULL
GROUP BY feed_id, service_date, route_id
