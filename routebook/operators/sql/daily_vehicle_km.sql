-- uses: operating_profile
SELECT feed_id, row_no, route_id, km_day FROM operating_profile
