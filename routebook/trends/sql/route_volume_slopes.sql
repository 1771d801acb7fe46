-- uses: snapshots, route_volumes
WITH points AS (
  SELECT *, (snapshot_date - DATE '2024-01-01')::HUGEINT AS x, volume::HUGEINT AS y
  FROM snapshots JOIN route_volumes USING (feed_id)
)
SELECT publisher_id, route_id, count(*) AS snapshots,
       min(snapshot_date) AS first_date, max(snapshot_date) AS last_date, avg(volume) AS mean_volume,
       CASE WHEN count(*) * sum(x * y) = sum(x) * sum(y) THEN 0 ELSE regr_slope(y, x) END AS slope,
       CASE WHEN min(y) = max(y) THEN NULL WHEN slope = 0 THEN 0 ELSE regr_r2(y, x) END AS r_squared
FROM points
GROUP BY publisher_id, route_id
HAVING count(*) >= 3
