-- uses: calls
WITH summary AS (
  SELECT feed_id, trip_id, count(*) AS n, max(arr_time) - min(dep_time) AS run_time, max(km) AS km
  FROM calls
  GROUP BY feed_id, trip_id
), readings AS (
  SELECT feed_id, trip_id, 2 * call_no AS step, arr_time AS reading FROM calls
  UNION ALL SELECT feed_id, trip_id, 2 * call_no + 1, dep_time FROM calls
), faults AS (
  SELECT feed_id, trip_id, 'one_call' AS fault FROM summary WHERE n = 1
  UNION SELECT feed_id, trip_id, 'untimed_end' FROM calls
        WHERE (call_no = 1 AND dep_time IS NULL) OR (call_no = call_count AND arr_time IS NULL)
  UNION SELECT feed_id, trip_id, 'time_backwards'
        FROM readings a JOIN readings b USING (feed_id, trip_id)
        WHERE a.step < b.step AND a.reading > b.reading
  UNION SELECT feed_id, trip_id, 'distance_backwards'
        FROM calls a JOIN calls b USING (feed_id, trip_id)
        WHERE a.call_no < b.call_no AND a.km > b.km
  UNION SELECT feed_id, trip_id, 'no_run_time' FROM summary WHERE run_time <= 0
  UNION SELECT feed_id, trip_id, 'too_fast' FROM summary
        WHERE run_time > 0 AND 60 * km > 150 * run_time
)
SELECT feed_id, trip_id, fault, n AS calls, run_time FROM faults JOIN summary USING (feed_id, trip_id)
