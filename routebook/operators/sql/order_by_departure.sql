-- uses: trip_facts
SELECT * FROM trip_facts ORDER BY feed_id, dep_time NULLS LAST, trip_id NULLS LAST, saturday NULLS LAST
