-- The band of every minute that a clock can show.
SELECT CAST(m AS INT) AS dep_time,
       CASE WHEN m < 600 THEN 'morning' WHEN m < 960 THEN 'day'
            WHEN m < 1200 THEN 'evening' ELSE 'night' END AS band
FROM range(6040) AS clock(m)
