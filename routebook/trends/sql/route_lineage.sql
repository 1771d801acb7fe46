-- uses: snapshots, renumbered_routes
WITH RECURSIVE seen AS (
  SELECT publisher_id, route_id, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen
  FROM snapshots JOIN routes USING (feed_id)
  WHERE route_id IS NOT NULL
  GROUP BY publisher_id, route_id
), links AS MATERIALIZED (
  SELECT publisher_id, old_route_id AS kin, new_route_id AS onward FROM renumbered_routes
  UNION SELECT publisher_id, new_route_id, old_route_id FROM renumbered_routes
), family AS (
  SELECT publisher_id, route_id, route_id AS kin FROM seen
  UNION
  SELECT publisher_id, route_id, onward FROM family JOIN links USING (publisher_id, kin)
)
SELECT me.*, first(kin ORDER BY other.first_seen, kin) AS lineage_id, count(*) AS lineage_size
FROM seen me
JOIN family USING (publisher_id, route_id)
JOIN seen other ON other.publisher_id = me.publisher_id AND other.route_id = kin
GROUP BY ALL
