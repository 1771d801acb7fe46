-- uses: service_volume_report, feed_attributes
SELECT * FROM service_volume_report LEFT JOIN feed_attributes USING (feed_id, route_id)
