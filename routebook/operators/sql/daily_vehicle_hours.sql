-- uses: operating_profile
SELECT feed_id, row_no, route_id, hr_day FROM operating_profile
