-- The distinct seconds at which each template trip starts a run.
WITH clocks AS (
  SELECT *,
         regexp_extract(start_time, '^ *([0-9]{1,2}):([0-9]{2})', ['h', 'm']) AS a,
         regexp_extract(end_time, '^ *([0-9]{1,2}):([0-9]{2})', ['h', 'm']) AS b
  FROM frequencies
  WHERE headway_secs > 0
)
SELECT DISTINCT feed_id, trip_id,
       unnest(range(3600 * TRY_CAST(a.h AS INT) + 60 * TRY_CAST(a.m AS INT),
                    3600 * TRY_CAST(b.h AS INT) + 60 * TRY_CAST(b.m AS INT), headway_secs)) AS moment
FROM clocks
