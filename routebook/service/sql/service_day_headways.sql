-- uses: day_starts
SELECT feed_id, route_id, direction_id, service_day, band, count(*) AS trips,
       count(headway) AS headways, avg(headway) AS mean_headway, max(headway) AS max_headway
FROM day_starts
GROUP BY ALL
