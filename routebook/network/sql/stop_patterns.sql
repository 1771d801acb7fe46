-- uses: calls
WITH paths AS (
  SELECT feed_id, trip_id, list(stop_id ORDER BY call_no) AS stop_ids FROM calls GROUP BY feed_id, trip_id
), used AS (
  SELECT feed_id, route_id, direction_id, stop_ids, count(DISTINCT trip_id) AS n, min(trip_id) AS example
  FROM trips JOIN paths USING (feed_id, trip_id)
  WHERE route_id IS NOT NULL
  GROUP BY ALL
)
SELECT feed_id, route_id, direction_id,
       row_number() OVER (same_way ORDER BY n DESC, example)::INT AS pattern_no,
       array_to_string(stop_ids, '>') AS stop_list, len(stop_ids)::INT AS stop_count,
       n AS trips, example AS example_trip_id, n / sum(n) OVER same_way AS share
FROM used
WINDOW same_way AS (PARTITION BY feed_id, route_id, direction_id)
