-- uses: timed_stop_times, monday_trips
WITH visits AS (
  SELECT feed_id, stop_id, route_id, arr_time, dep_time
  FROM timed_stop_times JOIN monday_trips USING (feed_id, trip_id)
  WHERE stop_id IS NOT NULL AND route_id IS NOT NULL
), waits AS (
  SELECT a.feed_id, a.stop_id, a.route_id, min(d.dep_time) - a.arr_time AS wait
  FROM visits a
  LEFT JOIN visits d
    ON d.feed_id = a.feed_id AND d.stop_id = a.stop_id AND d.route_id != a.route_id
   AND d.dep_time BETWEEN a.arr_time + 2 AND a.arr_time + 60
  WHERE a.arr_time IS NOT NULL
  GROUP BY a.feed_id, a.stop_id, a.route_id, a.arr_time
)
SELECT feed_id, stop_id, count(DISTINCT route_id) AS routes, count(*) AS arrivals,
       count(wait) AS connected, avg(wait) AS mean_wait, max(wait) AS max_wait
FROM waits
GROUP BY feed_id, stop_id
HAVING count(DISTINCT route_id) > 1
