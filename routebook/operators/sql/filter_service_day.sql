-- uses: attach_service_days
SELECT * FROM attach_service_days WHERE saturday = 1
