-- uses: day_starts
WITH sorted AS (
  SELECT feed_id, route_id, direction_id, count(*) AS n, list(headway ORDER BY headway) AS gaps,
         sum(headway) AS total, sum(headway * headway) AS squares
  FROM day_starts
  WHERE service_day = 'monday' AND headway IS NOT NULL
  GROUP BY ALL
), ranked AS (
  SELECT *, gaps[(n + 1) // 2] AS middle, gaps[(9 * n + 9) // 10] AS high FROM sorted
)
SELECT feed_id, route_id, direction_id, n AS headways, total / n AS mean_headway,
       middle AS median_headway, high AS p90_headway,
       len([gap FOR gap IN gaps IF gap < middle / 4]) AS bunched,
       squares / nullif(2 * total, 0) AS expected_wait
FROM ranked
