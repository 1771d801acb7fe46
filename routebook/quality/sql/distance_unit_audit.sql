-- uses: legs, placed_stops
WITH stretches AS (
  SELECT feed_id, route_id, from_stop_id, to_stop_id, min(leg_km) FILTER (leg_km > 0) AS listed
  FROM legs JOIN trips USING (feed_id, trip_id)
  WHERE route_id IS NOT NULL
  GROUP BY ALL
), compared AS (
  SELECT s.*, nullif(2 * 6371 * asin(sqrt(
           pow(sin((a.lat - b.lat) / 2), 2)
           + cos(a.lat) * cos(b.lat) * pow(sin((a.lon - b.lon) / 2), 2))), 0) AS straight
  FROM stretches s
  LEFT JOIN placed_stops a ON a.feed_id = s.feed_id AND a.stop_id = from_stop_id
  LEFT JOIN placed_stops b ON b.feed_id = s.feed_id AND b.stop_id = to_stop_id
)
SELECT feed_id, route_id, count(*) AS stretches, count(listed) AS measured_stretches,
       sum(listed) FILTER (straight IS NOT NULL) / sum(straight) FILTER (listed IS NOT NULL) AS ratio,
       CASE WHEN measured_stretches = 0 THEN 'missing'
            WHEN ratio IS NULL THEN 'unknown'
            WHEN ratio BETWEEN 0.5 AND 5 THEN 'kilometres'
            WHEN ratio BETWEEN 500 AND 5000 THEN 'metres'
            ELSE 'implausible' END AS unit
FROM compared
GROUP BY feed_id, route_id
