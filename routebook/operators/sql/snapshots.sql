-- Each publisher's last fetch of a day, with the snapshot before it.
SELECT publisher_id, snapshot_date, feed_id,
       lag(snapshot_date) OVER by_date AS previous_date,
       lag(feed_id) OVER by_date AS previous_feed_id,
       row_number() OVER by_date AS snapshot_no
FROM (
  SELECT *
  FROM feeds
  QUALIFY row_number() OVER (
    PARTITION BY publisher_id, snapshot_date ORDER BY fetched_at DESC, feed_id DESC) = 1
)
WINDOW by_date AS (PARTITION BY publisher_id ORDER BY snapshot_date)
