-- uses: monday_trips, latest_stops
WITH served AS (
  SELECT feed_id, stop_id, count(DISTINCT trip_id) AS trip_count, count(DISTINCT route_id) AS route_count
  FROM monday_trips JOIN stop_times USING (feed_id, trip_id)
  WHERE stop_id IS NOT NULL
  GROUP BY feed_id, stop_id
)
SELECT feed_id, row_number() OVER (PARTITION BY feed_id ORDER BY trip_count DESC, stop_id)::INT AS rank,
       stop_id, stop_name, trip_count AS trips, route_count AS routes
FROM served LEFT JOIN latest_stops USING (feed_id, stop_id)
QUALIFY rank <= 10
