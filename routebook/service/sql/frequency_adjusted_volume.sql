-- uses: monday_trips, template_runs
WITH templates AS (
  SELECT feed_id, trip_id, count(*) AS n FROM template_runs GROUP BY feed_id, trip_id
)
SELECT feed_id, route_id, count(*) AS listed_trips, count(n) AS template_trips,
       sum(coalesce(n, 1))::BIGINT AS runs
FROM monday_trips LEFT JOIN templates USING (feed_id, trip_id)
WHERE route_id IS NOT NULL
GROUP BY feed_id, route_id
