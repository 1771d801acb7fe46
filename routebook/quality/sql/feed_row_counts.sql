-- uses: weekday_trip_report
WITH all_rows AS (
  SELECT feed_id, 'calendar' AS table_name FROM calendar
  UNION ALL SELECT feed_id, 'trips' FROM trips
  UNION ALL SELECT feed_id, 'routes' FROM routes
  UNION ALL SELECT feed_id, 'result' FROM weekday_trip_report
), lines AS (
  SELECT feed_id, unnest(['calendar', 'trips', 'routes', 'result']) AS table_name
  FROM (SELECT feed_id FROM feeds UNION SELECT feed_id FROM all_rows)
)
SELECT lines.feed_id, lines.table_name, count(all_rows.feed_id) AS row_count
FROM lines LEFT JOIN all_rows USING (feed_id, table_name)
GROUP BY ALL
