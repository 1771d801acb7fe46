-- uses: snapshots, route_volumes
WITH ends AS (
  SELECT publisher_id, route_id,
         sum(if(snapshot_no = 1, volume, 0))::BIGINT AS volume_first,
         sum(if(snapshot_no = last_no, volume, 0))::BIGINT AS volume_last
  FROM (SELECT *, max(snapshot_no) OVER (PARTITION BY publisher_id) AS last_no FROM snapshots)
  JOIN route_volumes USING (feed_id)
  GROUP BY publisher_id, route_id
), changes AS (
  SELECT *, volume_last - volume_first AS delta, if(delta < 0, 'cut', 'gain') AS kind
  FROM ends
  WHERE volume_last != volume_first
)
SELECT publisher_id, kind,
       row_number() OVER (PARTITION BY publisher_id, kind ORDER BY abs(delta) DESC, route_id)::INT AS rank,
       route_id, volume_first, volume_last, delta
FROM changes
QUALIFY rank <= 5
