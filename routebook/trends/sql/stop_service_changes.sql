-- uses: snapshots, monday_trips
WITH served AS (
  SELECT feed_id, stop_id, count(DISTINCT trip_id) AS n
  FROM monday_trips JOIN stop_times USING (feed_id, trip_id)
  WHERE stop_id IS NOT NULL
  GROUP BY feed_id, stop_id
), was AS (
  SELECT s.*, stop_id, n FROM snapshots s JOIN served ON s.previous_feed_id = served.feed_id
), now AS (
  SELECT * FROM snapshots JOIN served USING (feed_id) WHERE snapshot_no > 1
)
SELECT publisher_id, snapshot_date, stop_id, previous_date,
       coalesce(was.n, 0) AS trips_before, coalesce(now.n, 0) AS trips_after,
       CASE WHEN was.n IS NULL THEN 'new' WHEN now.n IS NULL THEN 'lost'
            WHEN now.n > was.n THEN 'more' ELSE 'fewer' END AS change
FROM was FULL JOIN now USING (publisher_id, snapshot_date, previous_date, stop_id)
WHERE was.n IS DISTINCT FROM now.n
