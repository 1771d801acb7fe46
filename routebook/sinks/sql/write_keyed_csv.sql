-- uses: enrich_routes
SELECT feed_id, feed_id || strftime(snapshot_date, '/DB%Y%m%d.csv') AS path,
       count(row_no) AS rows_written
FROM feeds LEFT JOIN enrich_routes USING (feed_id)
GROUP BY feed_id, snapshot_date
