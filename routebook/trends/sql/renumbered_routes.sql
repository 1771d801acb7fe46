-- uses: snapshots, dedupe_routes, route_stops
WITH stop_sets AS (
  SELECT feed_id, route_id, list(stop_id) AS stop_ids
  FROM route_stops SEMI JOIN dedupe_routes USING (feed_id, route_id)
  GROUP BY feed_id, route_id
), pairs AS (
  SELECT publisher_id, snapshot_date, a.route_id AS old_route_id, b.route_id AS new_route_id,
         len(list_intersect(a.stop_ids, b.stop_ids)) AS shared_stops,
         shared_stops / (len(a.stop_ids) + len(b.stop_ids) - shared_stops) AS similarity
  FROM snapshots s
  JOIN stop_sets a ON a.feed_id = s.previous_feed_id
  JOIN stop_sets b ON b.feed_id = s.feed_id
  ANTI JOIN dedupe_routes stayed ON stayed.feed_id = s.feed_id AND stayed.route_id = a.route_id
  ANTI JOIN dedupe_routes known ON known.feed_id = s.previous_feed_id AND known.route_id = b.route_id
)
SELECT *
FROM pairs
WHERE similarity >= 0.5
QUALIFY row_number() OVER (PARTITION BY publisher_id, snapshot_date, old_route_id
                           ORDER BY similarity DESC, new_route_id) = 1
    AND row_number() OVER (PARTITION BY publisher_id, snapshot_date, new_route_id
                           ORDER BY similarity DESC, old_route_id) = 1
