-- uses: calls, monday_trips
WITH RECURSIVE moves AS MATERIALIZED (
  SELECT feed_id, stop_id, dep_time,
         lead(stop_id) OVER along AS to_stop_id, lead(arr_time) OVER along AS arrives
  FROM calls SEMI JOIN monday_trips USING (feed_id, trip_id)
  WHERE arr_time IS NOT NULL AND dep_time IS NOT NULL
  WINDOW along AS (PARTITION BY feed_id, trip_id ORDER BY call_no)
  QUALIFY arrives >= dep_time
), origins AS (
  SELECT feed_id, stop_id AS origin_stop_id
  FROM moves
  GROUP BY feed_id, stop_id
  QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY count(*) DESC, stop_id) = 1
), reached AS (
  SELECT feed_id, origin_stop_id AS stop_id, 480 AS at_minute FROM origins
  UNION
  SELECT feed_id, to_stop_id, min(arrives)
  FROM reached JOIN moves USING (feed_id, stop_id)
  WHERE dep_time >= at_minute
  GROUP BY feed_id, to_stop_id
)
SELECT feed_id, stop_id, origin_stop_id,
       min(at_minute) AS arrival_minute, min(at_minute) - 480 AS travel_minutes
FROM reached JOIN origins USING (feed_id)
GROUP BY feed_id, stop_id, origin_stop_id
