-- uses: snapshots, day_trips, trip_measures
WITH dates AS (
  SELECT publisher_id,
         unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE AS on_day
  FROM snapshots
  GROUP BY publisher_id
), in_force AS (
  SELECT d.publisher_id, on_day, feed_id, if(isodow(on_day) <= 5, 'monday', 'saturday') AS service_day
  FROM dates d ASOF JOIN snapshots s ON d.publisher_id = s.publisher_id AND on_day >= snapshot_date
)
SELECT publisher_id, date_trunc('month', on_day)::DATE AS month, route_id,
       count(DISTINCT on_day) AS service_days, count(*) AS trips, sum(coalesce(km, 0)) AS km
FROM in_force
JOIN day_trips USING (feed_id, service_day)
LEFT JOIN trip_measures USING (feed_id, trip_id)
WHERE route_id IS NOT NULL
GROUP BY ALL
