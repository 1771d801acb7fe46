-- uses: stop_distances, latest_stops
WITH RECURSIVE links AS MATERIALIZED (
  SELECT * FROM stop_distances WHERE metres <= 150
), heard AS (
  SELECT feed_id, stop_id, near_stop_id AS member FROM links
  UNION
  SELECT feed_id, near_stop_id, member FROM heard JOIN links USING (feed_id, stop_id)
), stations AS (
  SELECT feed_id, stop_id, min(member) AS station_id, count(*) AS station_stops
  FROM heard
  GROUP BY feed_id, stop_id
)
SELECT s.feed_id, s.stop_id, station_id, stop_name AS station_name, station_stops
FROM stations s JOIN latest_stops named ON named.feed_id = s.feed_id AND named.stop_id = station_id
