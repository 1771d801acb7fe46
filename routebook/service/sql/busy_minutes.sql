-- One row per Monday trip and minute in which it is under way.
-- uses: monday_runs
SELECT feed_id, route_id, dep_time, unnest(range(dep_time, arr_time))::INT AS at_minute
FROM monday_runs
WHERE run_time > 0
