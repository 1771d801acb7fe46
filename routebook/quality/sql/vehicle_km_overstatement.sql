-- uses: monday_runs
SELECT feed_id, route_id, direction_id, count(*) AS trips, count(km) AS measured_trips,
       count(*) FILTER (km < longest) AS short_trips,
       coalesce(count(*) * max(km), 0) AS nominal_km,
       coalesce(sum(km), 0) AS summed_km,
       count(*) * max(km) / nullif(sum(km), 0) AS ratio
FROM (
  SELECT *, max(km) OVER (PARTITION BY feed_id, route_id, direction_id) AS longest
  FROM monday_runs
  WHERE route_id IS NOT NULL AND direction_id IN (0, 1)
)
GROUP BY feed_id, route_id, direction_id
