-- uses: dedupe_routes, count_trips_by_day
SELECT feed_id, route_id, route_short_name, transport_type,
       coalesce(monday + monday_return, 0) AS volume,
       coalesce(saturday + saturday_return, 0) AS saturday_volume
FROM dedupe_routes LEFT JOIN count_trips_by_day USING (feed_id, route_id)
