-- uses: snapshots, route_volumes
SELECT *,
       100 * volume / nullif(first_value(volume) OVER by_date, 0) AS volume_index,
       avg(volume) OVER (by_date ROWS 2 PRECEDING) AS moving_mean
FROM (
  SELECT publisher_id, snapshot_date, transport_type, count(*) AS routes, sum(volume)::BIGINT AS volume
  FROM snapshots JOIN route_volumes USING (feed_id)
  GROUP BY ALL
)
WINDOW by_date AS (PARTITION BY publisher_id, transport_type ORDER BY snapshot_date)
