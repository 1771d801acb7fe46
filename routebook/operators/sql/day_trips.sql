-- Each trips row once per typical day on which it runs.
-- uses: monday_trips
SELECT *, 'monday' AS service_day FROM monday_trips
UNION ALL
SELECT *, 'saturday'
FROM trips SEMI JOIN (SELECT * FROM calendar WHERE saturday = 1) USING (feed_id, service_id)
