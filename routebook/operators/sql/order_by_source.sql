-- uses: service_volume_report
SELECT * FROM service_volume_report ORDER BY feed_id, row_no
