-- uses: snapshots, operating_profile, renumbered_routes
WITH work AS (
  SELECT DISTINCT feed_id, route_id, unnest([0, 1]) AS direction_id,
         unnest([monday, monday_return]) AS n,
         unnest([shape_dist_traveled, shape_dist_traveled_rt]) AS l
  FROM operating_profile
  WHERE route_id IS NOT NULL
), was AS (
  SELECT s.publisher_id, s.snapshot_date, previous_date,
         coalesce(new_route_id, route_id) AS route_id, direction_id, n, l
  FROM snapshots s
  JOIN work ON work.feed_id = previous_feed_id
  LEFT JOIN renumbered_routes r
    ON (r.publisher_id, r.snapshot_date, old_route_id) = (s.publisher_id, s.snapshot_date, route_id)
), now AS (
  SELECT * FROM snapshots JOIN work USING (feed_id) WHERE snapshot_no > 1
), sides AS (
  SELECT publisher_id, snapshot_date, previous_date, route_id,
         coalesce(was.n, 0) AS n0, coalesce(was.l, 0) AS l0,
         coalesce(now.n, 0) AS n1, coalesce(now.l, 0) AS l1
  FROM was FULL JOIN now USING (publisher_id, snapshot_date, previous_date, route_id, direction_id)
), effects AS (
  SELECT *, 'opened' AS cause, n1 * l1 AS km FROM sides WHERE n0 = 0
  UNION ALL
  SELECT *, 'closed', -n0 * l0 FROM sides WHERE n0 != 0 AND n1 = 0
  UNION ALL
  SELECT *, if(n1 > n0, 'more_trips', 'fewer_trips'), (n1 - n0) * l0 FROM sides WHERE n0 * n1 != 0
  UNION ALL
  SELECT *, if(l1 > l0, 'longer', 'shorter'), n1 * (l1 - l0) FROM sides WHERE n0 * n1 != 0
)
SELECT publisher_id, snapshot_date, cause, previous_date,
       count(DISTINCT route_id) AS routes, sum(km) AS km
FROM effects
WHERE km != 0
GROUP BY ALL
