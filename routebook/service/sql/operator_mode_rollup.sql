-- uses: route_profile_report
WITH latest AS (
  SELECT *
  FROM route_profile_report
  WHERE route_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY feed_id, route_id ORDER BY row_no DESC, routedata_row_no DESC) = 1
), levelled AS (
  SELECT 'operator_mode' AS level, * FROM latest
  UNION ALL SELECT 'operator', * REPLACE (NULL AS transport_type) FROM latest
  UNION ALL SELECT 'mode', * REPLACE (NULL AS operator) FROM latest
  UNION ALL SELECT 'feed', * REPLACE (NULL AS operator, NULL AS transport_type) FROM latest
), totals AS (
  SELECT feed_id, level, operator, transport_type, count(*) AS routes,
         sum(r.monday_total)::BIGINT AS monday_total, sum(r.saturday_total)::BIGINT AS saturday_total,
         sum(r.km_day) AS km_day, sum(r.hr_day) AS hr_day,
         sum(r.km_day * coalesce(vehicle_capacity, 0)) AS place_km
  FROM levelled r
  GROUP BY feed_id, level, operator, transport_type
)
SELECT *, km_day / nullif(sum(km_day) OVER (PARTITION BY feed_id, level), 0) AS km_share FROM totals
