-- uses: busy_minutes
WITH under_way AS (
  SELECT feed_id, route_id, at_minute, count(*) AS n
  FROM busy_minutes
  WHERE route_id IS NOT NULL
  GROUP BY GROUPING SETS ((feed_id, route_id, at_minute), (feed_id, at_minute))
)
SELECT feed_id, route_id, n AS peak_vehicles, min(at_minute) AS peak_minute, count(*) AS minutes_at_peak
FROM (SELECT * FROM under_way QUALIFY n = max(n) OVER (PARTITION BY feed_id, route_id))
GROUP BY feed_id, route_id, n
