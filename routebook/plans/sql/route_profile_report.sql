-- uses: round_report, feed_attributes
SELECT * REPLACE (round_even(fare * 100, 0) / 100 AS fare)
FROM round_report LEFT JOIN feed_attributes USING (feed_id, route_id)
