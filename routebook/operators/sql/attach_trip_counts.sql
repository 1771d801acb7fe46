-- uses: count_trips_by_day
SELECT feed_id, row_no, route_id, monday, saturday, monday_return, saturday_return
FROM routes LEFT JOIN count_trips_by_day USING (feed_id, route_id)
