-- uses: route_stops, route_links
WITH RECURSIVE links AS MATERIALIZED (FROM route_links), hubs AS (
  SELECT feed_id, stop_id AS hub_stop_id
  FROM route_stops
  GROUP BY feed_id, stop_id
  QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY count(*) DESC, stop_id) = 1
), sizes AS MATERIALIZED (
  SELECT feed_id, count(DISTINCT route_id) AS route_count FROM route_stops GROUP BY feed_id
), ridden AS (
  SELECT feed_id, route_id, 1 AS ride FROM route_stops JOIN hubs USING (feed_id) WHERE stop_id = hub_stop_id
  UNION
  SELECT feed_id, onward, ride + 1
  FROM ridden JOIN links USING (feed_id, route_id) JOIN sizes USING (feed_id)
  WHERE ride < route_count
)
SELECT feed_id, stop_id, hub_stop_id, if(stop_id = hub_stop_id, 0, min(ride)) AS rides
FROM route_stops JOIN hubs USING (feed_id) LEFT JOIN ridden USING (feed_id, route_id)
GROUP BY feed_id, stop_id, hub_stop_id
