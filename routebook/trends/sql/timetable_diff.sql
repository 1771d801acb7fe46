-- uses: snapshots, monday_runs
WITH starts AS (
  SELECT DISTINCT feed_id, route_id, direction_id, dep_time
  FROM monday_runs
  WHERE route_id IS NOT NULL AND direction_id IN (0, 1) AND dep_time IS NOT NULL
), was AS (
  SELECT s.feed_id, route_id, direction_id, dep_time
  FROM snapshots s JOIN starts ON s.previous_feed_id = starts.feed_id
), now AS (
  SELECT starts.* FROM snapshots JOIN starts USING (feed_id) WHERE snapshot_no > 1
), fates AS (
  SELECT *, 'kept' AS fate FROM (FROM was INTERSECT FROM now)
  UNION ALL SELECT *, 'added' FROM (FROM now EXCEPT FROM was)
  UNION ALL SELECT *, 'removed' FROM (FROM was EXCEPT FROM now)
), marked AS (
  SELECT *, EXISTS (
           FROM fates r
           WHERE r.fate = 'removed' AND r.feed_id = f.feed_id AND r.route_id = f.route_id
             AND r.direction_id = f.direction_id AND abs(r.dep_time - f.dep_time) <= 5) AS near_removed
  FROM fates f
)
SELECT publisher_id, snapshot_date, route_id, direction_id, previous_date,
       count(*) FILTER (fate = 'kept') AS kept,
       count(*) FILTER (fate = 'added') AS added,
       count(*) FILTER (fate = 'removed') AS removed,
       count(*) FILTER (fate = 'added' AND near_removed) AS shifted
FROM marked JOIN snapshots USING (feed_id)
GROUP BY ALL
HAVING added + removed > 0
