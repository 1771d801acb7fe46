-- uses: legs
WITH segments AS (
  SELECT *, count(*) OVER (PARTITION BY feed_id, route_id) AS n
  FROM (
    SELECT DISTINCT feed_id, route_id, from_stop_id, to_stop_id
    FROM legs JOIN trips USING (feed_id, trip_id)
    WHERE from_stop_id != to_stop_id
  )
)
SELECT feed_id, a.route_id AS route_a, b.route_id AS route_b, a.n AS segments_a, b.n AS segments_b,
       count(*) AS shared_segments, count(*) / least(a.n, b.n) AS overlap
FROM segments a JOIN segments b USING (feed_id, from_stop_id, to_stop_id)
WHERE a.route_id < b.route_id
GROUP BY feed_id, a.route_id, b.route_id, a.n, b.n
