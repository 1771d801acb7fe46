-- uses: service_volume_report
SELECT report.*, snapshot_date FROM service_volume_report report LEFT JOIN feeds USING (feed_id)
