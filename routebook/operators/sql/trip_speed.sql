-- uses: trip_measures
SELECT feed_id, trip_id, km, run_time, round_even(km / nullif(run_time, 0) * 60 * 10, 0) / 10 AS speed
FROM trip_measures
