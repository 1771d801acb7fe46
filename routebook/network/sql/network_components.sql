-- uses: route_stops, route_links
WITH RECURSIVE links AS MATERIALIZED (FROM route_links), heard AS (
  SELECT feed_id, route_id, min(stop_id) AS smallest FROM route_stops GROUP BY feed_id, route_id
  UNION
  SELECT feed_id, onward, smallest FROM heard JOIN links USING (feed_id, route_id)
), members AS (
  SELECT *
  FROM route_stops
  JOIN (SELECT feed_id, route_id, min(smallest) AS component_id FROM heard GROUP BY ALL)
    USING (feed_id, route_id)
), components AS (
  SELECT feed_id, component_id, count(DISTINCT stop_id) AS component_stops,
         count(DISTINCT route_id) AS component_routes,
         row_number() OVER (PARTITION BY feed_id ORDER BY component_stops DESC, component_id) = 1 AS is_main
  FROM members
  GROUP BY feed_id, component_id
)
SELECT DISTINCT feed_id, stop_id, component_id, component_stops, component_routes, is_main
FROM members JOIN components USING (feed_id, component_id)
