SELECT *
FROM stops
WHERE stop_id IS NOT NULL
QUALIFY row_no = max(row_no) OVER (PARTITION BY feed_id, stop_id)
