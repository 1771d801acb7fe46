-- uses: snapshots, monday_runs
SELECT *, lag(snapshot_date) OVER by_date AS previous_date, speed / lag(speed) OVER by_date AS speed_ratio
FROM (
  SELECT publisher_id, snapshot_date, route_id, count(*) AS trips, avg(run_time) AS mean_run_time,
         60 * sum(km) / sum(run_time) AS speed
  FROM snapshots JOIN monday_runs USING (feed_id)
  WHERE route_id IS NOT NULL AND km > 0 AND run_time > 0
  GROUP BY ALL
)
WINDOW by_date AS (PARTITION BY publisher_id, route_id ORDER BY snapshot_date)
