-- uses: dated_calendar
WITH classes AS (
  SELECT feed_id, service_id,
         min(CASE WHEN snapshot_date BETWEEN starts AND ends THEN 1
                  WHEN starts IS NULL OR ends IS NULL THEN 2
                  WHEN starts > snapshot_date THEN 3
                  ELSE 4 END) AS class
  FROM dated_calendar JOIN feeds USING (feed_id)
  WHERE monday = 1
  GROUP BY feed_id, service_id
)
SELECT feed_id, route_id, count(*) AS monday_trips,
       count(*) FILTER (class = 1) AS current_trips,
       count(*) FILTER (class = 2) AS undated_trips,
       count(*) FILTER (class = 3) AS future_trips,
       count(*) FILTER (class = 4) AS expired_trips,
       count(*) FILTER (class > 2) / count(*) AS out_of_date_share
FROM trips JOIN classes USING (feed_id, service_id)
WHERE route_id IS NOT NULL
GROUP BY feed_id, route_id
