-- uses: dedupe_routes, count_trips_by_direction
SELECT feed_id, row_no, route_id, route_short_name, transport_type,
       outbound, inbound, outbound + inbound AS total
FROM dedupe_routes JOIN count_trips_by_direction USING (feed_id, route_id)
WHERE route_short_name IS NULL OR route_short_name NOT LIKE 'К%'
