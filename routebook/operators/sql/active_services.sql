SELECT DISTINCT feed_id, service_id FROM calendar WHERE monday = 1 AND service_id IS NOT NULL
