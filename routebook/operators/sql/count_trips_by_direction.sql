-- uses: active_services
SELECT t.feed_id, route_id,
       count(s.service_id) FILTER (direction_id = 0) AS outbound,
       count(s.service_id) FILTER (direction_id IS DISTINCT FROM 0) AS inbound
FROM trips t LEFT JOIN active_services s USING (feed_id, service_id)
WHERE route_id IS NOT NULL
GROUP BY t.feed_id, route_id
