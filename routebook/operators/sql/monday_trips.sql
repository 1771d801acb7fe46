-- uses: active_services
SELECT * FROM trips SEMI JOIN active_services USING (feed_id, service_id)
