-- uses: weekday_trip_report, service_volume_report, route_profile_report
WITH lines AS (
  SELECT feed_id, 'weekday' AS report, total FROM weekday_trip_report
  UNION ALL SELECT feed_id, 'volume', monday_total FROM service_volume_report
  UNION ALL SELECT feed_id, 'profile', monday_total FROM route_profile_report
), ledger AS (
  SELECT feed_id, unnest(['weekday', 'volume', 'profile']) AS report, snapshot_date FROM feeds
)
SELECT feed_id, report, snapshot_date,
       CASE WHEN snapshot_date < DATE '2024-04-01' THEN 1 ELSE 2 END AS run_no,
       count(total) AS rows_stored,
       coalesce(sum(total), 0)::BIGINT AS monday_trips
FROM ledger LEFT JOIN lines USING (feed_id, report)
GROUP BY feed_id, report, snapshot_date
