-- uses: day_starts
SELECT feed_id, route_id, direction_id, service_day, dep_time // 60 AS hour,
       string_agg(printf('%02d', dep_time % 60), ' ' ORDER BY dep_time) AS minutes,
       count(*) AS departures
FROM (SELECT DISTINCT feed_id, route_id, direction_id, service_day, dep_time FROM day_starts)
GROUP BY ALL
