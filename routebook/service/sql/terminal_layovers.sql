-- uses: monday_runs
WITH runs AS (
  SELECT * FROM monday_runs WHERE route_id IS NOT NULL AND direction_id IN (0, 1) AND run_time > 0
), waits AS (
  SELECT *, (SELECT min(b.dep_time - a.arr_time)
             FROM runs b
             WHERE b.feed_id = a.feed_id AND b.route_id = a.route_id AND b.direction_id != a.direction_id
               AND b.dep_time - a.arr_time BETWEEN 0 AND 120) AS layover
  FROM runs a
)
SELECT feed_id, route_id, direction_id, count(*) AS arrivals, count(layover) AS layovers,
       coalesce(sum(layover), 0)::BIGINT AS layover_minutes,
       min(layover) AS min_layover, max(layover) AS max_layover
FROM waits
GROUP BY feed_id, route_id, direction_id
