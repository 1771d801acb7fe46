-- uses: dated_calendar
WITH exceptions AS (
  SELECT feed_id, service_id, exception_type, try_strptime(e.date, '%Y%m%d')::DATE AS day
  FROM calendar_dates e
  WHERE e.date SIMILAR TO '[0-9]{8}' AND e.date >= '0001'
), spans AS (
  SELECT feed_id, service_id, starts, ends
  FROM dated_calendar
  WHERE starts <= ends AND 1 IN (monday, tuesday, wednesday, thursday, friday, saturday, sunday)
  UNION ALL
  SELECT feed_id, service_id, day, day FROM exceptions WHERE exception_type = 1
), removed AS (
  FROM exceptions WHERE exception_type = 2
), outer_days AS (
  -- With n days removed, the first and last that remain are within n days of a span's ends.
  SELECT feed_id, service_id, unnest([least(starts + n::INT, ends), greatest(ends - n::INT, starts)]) AS day
  FROM spans
  LEFT JOIN (SELECT feed_id, service_id, count(*) AS removals FROM removed GROUP BY ALL)
    USING (feed_id, service_id),
  unnest(range(coalesce(removals, 0) + 1)) AS steps(n)
), validity AS (
  SELECT feed_id, service_id, min(day) AS starts, max(day) AS ends
  FROM outer_days ANTI JOIN removed USING (feed_id, service_id, day)
  GROUP BY ALL
)
SELECT feed_id, route_id, max(ends) AS valid_until, (max(ends) - snapshot_date)::INT AS days_left,
       count(*) AS trips,
       count(*) FILTER (starts <= snapshot_date AND ends BETWEEN snapshot_date AND snapshot_date + 13)
         AS lapsing_trips
FROM trips
JOIN feeds USING (feed_id)
LEFT JOIN validity USING (feed_id, service_id)
WHERE route_id IS NOT NULL
GROUP BY feed_id, route_id, snapshot_date
