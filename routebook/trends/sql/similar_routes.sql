-- uses: route_stops
WITH members AS (
  SELECT *, count(*) OVER (PARTITION BY publisher_id, route_id) AS n
  FROM (SELECT DISTINCT publisher_id, route_id, stop_id FROM route_stops JOIN feeds USING (feed_id))
)
SELECT publisher_id, a.route_id AS route_a, b.route_id AS route_b, count(*) AS shared_stops,
       count(*) / (a.n + b.n - count(*)) AS similarity
FROM members a JOIN members b USING (publisher_id, stop_id)
WHERE a.route_id < b.route_id
GROUP BY publisher_id, a.route_id, b.route_id, a.n, b.n
HAVING 5 * count(*) >= 3 * (a.n + b.n - count(*))
