SELECT feed_id, route_id, route_short_name, transport_type, first_row_no AS row_no
FROM (
  SELECT *, min(row_no) OVER same_id AS first_row_no, max(row_no) OVER same_id AS last_row_no
  FROM routes
  WHERE route_id IS NOT NULL
  WINDOW same_id AS (PARTITION BY feed_id, route_id)
)
WHERE row_no = last_row_no
