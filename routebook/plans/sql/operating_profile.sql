-- uses: service_volume_report, fill_missing_measures
SELECT volumes.*, measures.* EXCLUDE (feed_id, row_no, route_id),
       monday * shape_dist_traveled + monday_return * shape_dist_traveled_rt AS km_day,
       (monday * probeg + monday_return * probeg_rt) / 60 AS hr_day
FROM service_volume_report volumes JOIN fill_missing_measures measures USING (feed_id, row_no)
