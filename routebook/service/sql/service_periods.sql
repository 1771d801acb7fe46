-- uses: day_starts
WITH numbered AS (
  SELECT *, count(*) FILTER (headway IS NULL OR headway > 60) OVER (
           PARTITION BY feed_id, route_id, direction_id ORDER BY dep_time)::INT AS period_no
  FROM day_starts
  WHERE service_day = 'monday'
)
SELECT feed_id, route_id, direction_id, period_no,
       min(dep_time) AS first_departure, max(dep_time) AS last_departure, count(*) AS trips,
       min(dep_time) - lag(max(dep_time)) OVER (
         PARTITION BY feed_id, route_id, direction_id ORDER BY period_no) AS break_before
FROM numbered
GROUP BY feed_id, route_id, direction_id, period_no
