-- uses: legs, monday_trips
SELECT feed_id, from_stop_id, to_stop_id, count(*) AS legs, sum(leg_minutes)::BIGINT AS minutes,
       sum(leg_km) AS km, 60 * sum(leg_km) / nullif(sum(leg_minutes), 0) AS speed
FROM legs SEMI JOIN monday_trips USING (feed_id, trip_id)
WHERE leg_minutes >= 0 AND leg_km >= 0
GROUP BY feed_id, from_stop_id, to_stop_id
