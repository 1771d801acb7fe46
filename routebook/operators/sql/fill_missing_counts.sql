-- uses: attach_trip_counts
SELECT feed_id, row_no, route_id,
       coalesce(monday, 0) AS monday, coalesce(saturday, 0) AS saturday,
       coalesce(monday_return, 0) AS monday_return, coalesce(saturday_return, 0) AS saturday_return
FROM attach_trip_counts
