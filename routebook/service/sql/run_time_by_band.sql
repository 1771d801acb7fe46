-- uses: monday_runs
SELECT *, speed / max(speed) OVER (PARTITION BY feed_id, route_id, direction_id) AS relative_speed
FROM (
  SELECT feed_id, route_id, direction_id, band, count(*) AS trips, min(run_time) AS min_run_time,
         median(run_time)::DOUBLE AS median_run_time, max(run_time) AS max_run_time,
         60 * sum(km) / sum(run_time) AS speed
  FROM monday_runs
  WHERE route_id IS NOT NULL AND direction_id IN (0, 1) AND km > 0 AND run_time > 0
  GROUP BY ALL
)
