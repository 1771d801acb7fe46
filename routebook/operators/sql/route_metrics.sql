-- The measures of every route that has a trip of a known service.
-- uses: spaced_trips
WITH known AS (
  SELECT *,
         round(avg_speed * 10) AS tenths,
         CASE WHEN direction_id = 0 AND monday = 1 THEN headway::DOUBLE END AS mon,
         CASE WHEN direction_id = 0 AND saturday = 1 THEN headway::DOUBLE END AS sat
  FROM spaced_trips SEMI JOIN calendar USING (feed_id, service_id)
  WHERE route_id IS NOT NULL
), commonest AS (
  SELECT feed_id, route_id, mon::INT AS "interval", count(*) AS interval_count
  FROM known
  WHERE mon IS NOT NULL
  GROUP BY feed_id, route_id, mon
  QUALIFY row_number() OVER (PARTITION BY feed_id, route_id ORDER BY count(*) DESC, mon) = 1
), measured AS (
  SELECT feed_id, route_id,
         avg(tenths) FILTER (monday = 1) / 10 AS avg_speed,
         avg(tenths) FILTER (saturday = 1) / 10 AS avg_speed_sat,
         avg(mon) FILTER (band = 'morning') AS interval_morning,
         avg(mon) FILTER (band = 'day') AS interval_day,
         avg(mon) FILTER (band = 'evening') AS interval_evening,
         avg(mon) FILTER (band = 'night') AS interval_night,
         max(mon)::INT AS interval_max,
         avg(sat) FILTER (band = 'morning') AS interval_satmorning,
         avg(sat) FILTER (band = 'day') AS interval_satday,
         avg(sat) FILTER (band = 'evening') AS interval_satevening,
         avg(sat) FILTER (band = 'night') AS interval_satnight,
         max(sat)::INT AS interval_satmax,
         avg(k.probeg::DOUBLE) FILTER (monday = 1 AND direction_id = 0) AS probeg,
         avg(k.probeg::DOUBLE) FILTER (monday = 1 AND direction_id = 1) AS probeg_rt,
         max(k.shape_dist_traveled) FILTER (monday = 1 AND direction_id = 0) AS shape_dist_traveled,
         max(k.shape_dist_traveled) FILTER (monday = 1 AND direction_id = 1) AS shape_dist_traveled_rt
  FROM known k
  GROUP BY feed_id, route_id
)
SELECT feed_id, route_id, avg_speed, avg_speed_sat, "interval", interval_count,
       measured.* EXCLUDE (feed_id, route_id, avg_speed, avg_speed_sat)
FROM measured LEFT JOIN commonest USING (feed_id, route_id)
