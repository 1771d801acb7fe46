-- The calendar with its validity as dates; unreadable ones are null.
SELECT *,
       CASE WHEN start_date SIMILAR TO '[0-9]{8}' AND start_date >= '0001'
            THEN try_strptime(start_date, '%Y%m%d')::DATE END AS starts,
       CASE WHEN end_date SIMILAR TO '[0-9]{8}' AND end_date >= '0001'
            THEN try_strptime(end_date, '%Y%m%d')::DATE END AS ends
FROM calendar
