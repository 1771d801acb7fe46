-- uses: weekday_trip_report
SELECT feed_id, feed_id || strftime(snapshot_date, '/result%Y%m%d.csv') AS path,
       count(row_no) AS rows_written
FROM feeds LEFT JOIN weekday_trip_report USING (feed_id)
GROUP BY feed_id, snapshot_date
