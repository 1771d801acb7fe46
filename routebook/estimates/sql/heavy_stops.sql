SELECT publisher_id, stop_id,
       sum(count(*)) OVER (PARTITION BY publisher_id)::BIGINT AS publisher_rows,
       count(*) AS estimated_rows
FROM stop_times JOIN feeds USING (feed_id)
WHERE stop_id IS NOT NULL
GROUP BY publisher_id, stop_id
QUALIFY 50 * estimated_rows > publisher_rows
