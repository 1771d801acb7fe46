-- uses: snapshots, route_volumes
WITH sightings AS (
  SELECT *, snapshot_no - row_number() OVER (
           PARTITION BY publisher_id, route_id, route_short_name, transport_type, volume
           ORDER BY snapshot_no) AS island
  FROM snapshots JOIN route_volumes USING (feed_id)
), runs AS (
  SELECT publisher_id, route_id, route_short_name, transport_type, volume,
         min(snapshot_date) AS valid_from, max(snapshot_no) + 1 AS snapshot_no
  FROM sightings
  GROUP BY publisher_id, route_id, route_short_name, transport_type, volume, island
)
SELECT publisher_id, route_id,
       row_number() OVER (PARTITION BY publisher_id, route_id ORDER BY valid_from)::INT AS version,
       valid_from, snapshot_date AS valid_to, route_short_name, transport_type, volume
FROM runs LEFT JOIN snapshots USING (publisher_id, snapshot_no)
