-- uses: monday_trips
SELECT * FROM monday_trips
