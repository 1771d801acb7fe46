-- uses: calls, monday_trips, minute_bands
SELECT feed_id, stop_id, band, count(*) AS departures,
       avg(headway) AS mean_headway, max(headway) AS max_headway
FROM (
  SELECT *, dep_time - lag(dep_time) OVER (PARTITION BY feed_id, stop_id ORDER BY dep_time) AS headway
  FROM calls JOIN minute_bands USING (dep_time) SEMI JOIN monday_trips USING (feed_id, trip_id)
  WHERE call_no < call_count
)
GROUP BY feed_id, stop_id, band
