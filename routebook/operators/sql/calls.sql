-- Distinct stop times that have their keys and a sequence number to themselves.
-- uses: timed_stop_times
WITH different AS (
  SELECT DISTINCT * EXCLUDE (shape_dist_traveled)
  FROM timed_stop_times
  WHERE trip_id IS NOT NULL AND stop_id IS NOT NULL AND stop_sequence IS NOT NULL
), undisputed AS (
  SELECT * FROM different QUALIFY count(*) OVER (PARTITION BY feed_id, trip_id, stop_sequence) = 1
)
SELECT feed_id, trip_id, stop_sequence, stop_id, arr_time, dep_time, km,
       row_number() OVER (PARTITION BY feed_id, trip_id ORDER BY stop_sequence) AS call_no,
       count(*) OVER (PARTITION BY feed_id, trip_id) AS call_count
FROM undisputed
