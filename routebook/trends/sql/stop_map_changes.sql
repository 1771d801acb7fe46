-- uses: snapshots, placed_stops
WITH listed AS (
  SELECT feed_id, stop_id, s.stop_name, lat, lon
  FROM stops s LEFT JOIN placed_stops USING (feed_id, stop_id)
  WHERE stop_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY feed_id, stop_id ORDER BY s.row_no DESC) = 1
), a AS (
  SELECT s.*, p.* EXCLUDE (feed_id) FROM snapshots s JOIN listed p ON s.previous_feed_id = p.feed_id
), b AS (
  SELECT * FROM snapshots JOIN listed USING (feed_id) WHERE snapshot_no > 1
)
SELECT publisher_id, snapshot_date, stop_id, previous_date,
       a.stop_name AS name_before, b.stop_name AS name_after,
       2 * 6371000 * asin(sqrt(
         pow(sin((a.lat - b.lat) / 2), 2)
         + cos(a.lat) * cos(b.lat) * pow(sin((a.lon - b.lon) / 2), 2))) AS moved_metres,
       CASE WHEN a.feed_id IS NULL THEN 'added'
            WHEN b.feed_id IS NULL THEN 'removed'
            WHEN moved_metres >= 25 AND name_before IS DISTINCT FROM name_after
              THEN 'moved and renamed'
            WHEN moved_metres >= 25 THEN 'moved'
            WHEN name_before IS DISTINCT FROM name_after THEN 'renamed' END AS change
FROM a FULL JOIN b USING (publisher_id, snapshot_date, previous_date, stop_id)
WHERE change IS NOT NULL
