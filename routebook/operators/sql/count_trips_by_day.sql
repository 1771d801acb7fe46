-- uses: attach_service_days
SELECT feed_id, route_id,
       coalesce(sum(t.monday) FILTER (direction_id = 0), 0)::BIGINT AS monday,
       coalesce(sum(t.saturday) FILTER (direction_id = 0), 0)::BIGINT AS saturday,
       coalesce(sum(t.monday) FILTER (direction_id = 1), 0)::BIGINT AS monday_return,
       coalesce(sum(t.saturday) FILTER (direction_id = 1), 0)::BIGINT AS saturday_return
FROM attach_service_days t
WHERE route_id IS NOT NULL
GROUP BY feed_id, route_id
