-- uses: calls
WITH readings AS (
  SELECT feed_id, trip_id, 2 * call_no AS step, arr_time AS listed FROM calls
  UNION ALL SELECT feed_id, trip_id, 2 * call_no + 1, dep_time FROM calls
), falls AS (
  SELECT *, lag(listed) OVER (PARTITION BY feed_id, trip_id ORDER BY step) - listed > 720 AS wrapped
  FROM readings
  WHERE listed IS NOT NULL
), unwrapped AS (
  SELECT *, listed + 1440 * count(*) FILTER (wrapped) OVER (
           PARTITION BY feed_id, trip_id ORDER BY step) AS actual
  FROM falls
)
SELECT feed_id, trip_id, count(*) FILTER (wrapped) AS wraps,
       min(listed) FILTER (step % 2 = 1) AS listed_start,
       max(listed) FILTER (step % 2 = 0) - listed_start AS listed_run_time,
       min(actual) FILTER (step % 2 = 1) AS true_start,
       max(actual) FILTER (step % 2 = 0) - true_start AS true_run_time
FROM unwrapped
GROUP BY feed_id, trip_id
HAVING wraps > 0
