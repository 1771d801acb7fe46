-- uses: timed_stop_times
SELECT feed_id, trip_id,
       max(arr_time) - min(dep_time) AS run_time,
       max(arr_time) AS arr_time,
       min(dep_time) AS dep_time,
       max(km) AS km,
       count(*) AS stop_rows
FROM timed_stop_times
WHERE trip_id IS NOT NULL
GROUP BY feed_id, trip_id
