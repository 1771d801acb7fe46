-- uses: trip_totals
SELECT feed_id, row_no, routes.route_id, route_short_name, transport_type,
       monday, saturday, monday_return, saturday_return, monday_total, saturday_total
FROM routes JOIN trip_totals USING (feed_id, row_no)
