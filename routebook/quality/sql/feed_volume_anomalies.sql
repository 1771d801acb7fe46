-- uses: snapshots
WITH sized AS (
  SELECT *, (SELECT count(*) FROM trips WHERE trips.feed_id = snapshots.feed_id) AS trip_rows
  FROM snapshots
)
SELECT s.publisher_id, s.snapshot_date, s.feed_id, s.trip_rows,
       median(e.trip_rows)::DOUBLE AS baseline,
       CASE WHEN count(e.feed_id) < 2 THEN 'too_early'
            WHEN s.trip_rows < 0.75 * baseline THEN 'low'
            WHEN s.trip_rows > 1.25 * baseline THEN 'high'
            ELSE 'normal' END AS verdict
FROM sized s
LEFT JOIN sized e ON s.publisher_id = e.publisher_id AND s.snapshot_no - e.snapshot_no BETWEEN 1 AND 5
GROUP BY s.publisher_id, s.snapshot_date, s.feed_id, s.trip_rows
