-- uses: snapshots, service_volume_report
SELECT publisher_id, snapshot_date, report.*
FROM snapshots JOIN service_volume_report report USING (feed_id)
