-- uses: snapshots, route_volumes
WITH was AS (
  SELECT s.*, v.* EXCLUDE (feed_id)
  FROM snapshots s JOIN route_volumes v ON s.previous_feed_id = v.feed_id
), now AS (
  SELECT * FROM snapshots JOIN route_volumes USING (feed_id) WHERE snapshot_no > 1
)
SELECT publisher_id, snapshot_date, route_id, previous_date,
       CASE WHEN was.feed_id IS NULL THEN 'opened'
            WHEN now.feed_id IS NULL THEN 'closed'
            ELSE 'changed' END AS change,
       was.volume AS monday_before, now.volume AS monday_after,
       was.saturday_volume AS saturday_before, now.saturday_volume AS saturday_after,
       coalesce(now.volume, 0) - coalesce(was.volume, 0) AS monday_delta,
       coalesce(now.saturday_volume, 0) - coalesce(was.saturday_volume, 0) AS saturday_delta
FROM was FULL JOIN now USING (publisher_id, snapshot_date, previous_date, route_id)
WHERE was.volume IS DISTINCT FROM now.volume OR was.saturday_volume != now.saturday_volume
