-- uses: snapshots, round_report
WITH figures AS (
  SELECT DISTINCT feed_id, route_id,
         unnest(['avg_speed', 'interval', 'interval_max', 'km_day', 'hr_day']) AS measure,
         unnest([avg_speed, "interval", interval_max, km_day, hr_day]) AS figure
  FROM round_report
)
SELECT publisher_id, snapshot_date, a.route_id, previous_date, a.measure,
       a.figure AS before, b.figure AS after
FROM snapshots s
JOIN figures a ON a.feed_id = s.previous_feed_id
JOIN figures b ON b.feed_id = s.feed_id AND b.route_id = a.route_id AND b.measure = a.measure
WHERE a.figure IS DISTINCT FROM b.figure
