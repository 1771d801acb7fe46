-- The days of each feed's next four weeks on which a service really runs.
-- uses: dated_calendar
WITH horizon AS (
  SELECT feed_id, snapshot_date + unnest(range(28))::INT AS service_date FROM feeds
), exceptions AS (
  SELECT h.feed_id, service_id, service_date, exception_type
  FROM horizon h
  JOIN calendar_dates e ON h.feed_id = e.feed_id AND e.date = strftime(service_date, '%Y%m%d')
)
SELECT feed_id, service_id, service_date
FROM horizon JOIN dated_calendar USING (feed_id)
WHERE service_date BETWEEN starts AND ends
  AND [monday, tuesday, wednesday, thursday, friday, saturday, sunday][isodow(service_date)] = 1
UNION SELECT feed_id, service_id, service_date FROM exceptions WHERE exception_type = 1
EXCEPT SELECT feed_id, service_id, service_date FROM exceptions WHERE exception_type = 2
