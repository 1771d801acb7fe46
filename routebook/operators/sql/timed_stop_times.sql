-- Stop times with their clocks as minutes and a finite distance.
SELECT *,
       60 * TRY_CAST(regexp_extract(arrival_time, '^ *([0-9]{1,2}):([0-9]{2})', 1) AS INT)
          + TRY_CAST(regexp_extract(arrival_time, '^ *([0-9]{1,2}):([0-9]{2})', 2) AS INT) AS arr_time,
       60 * TRY_CAST(regexp_extract(departure_time, '^ *([0-9]{1,2}):([0-9]{2})', 1) AS INT)
          + TRY_CAST(regexp_extract(departure_time, '^ *([0-9]{1,2}):([0-9]{2})', 2) AS INT) AS dep_time,
       CASE WHEN isfinite(shape_dist_traveled) THEN shape_dist_traveled END AS km
FROM stop_times
