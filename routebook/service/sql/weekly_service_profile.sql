-- uses: dedupe_routes
WITH pairs AS (
  SELECT * FROM trips JOIN calendar USING (feed_id, service_id) WHERE direction_id IN (0, 1)
), totals AS (
  SELECT feed_id, route_id,
         coalesce(sum(monday), 0)::BIGINT AS monday_total,
         coalesce(sum(tuesday), 0)::BIGINT AS tuesday_total,
         coalesce(sum(wednesday), 0)::BIGINT AS wednesday_total,
         coalesce(sum(thursday), 0)::BIGINT AS thursday_total,
         coalesce(sum(friday), 0)::BIGINT AS friday_total,
         coalesce(sum(saturday), 0)::BIGINT AS saturday_total,
         coalesce(sum(sunday), 0)::BIGINT AS sunday_total
  FROM dedupe_routes LEFT JOIN pairs USING (feed_id, route_id)
  GROUP BY feed_id, route_id
)
SELECT *,
       monday_total + tuesday_total + wednesday_total + thursday_total + friday_total
         + saturday_total + sunday_total AS week_total,
       list_unique([monday_total, tuesday_total, wednesday_total, thursday_total, friday_total]) = 1
         AS monday_typical,
       saturday_total = sunday_total AS saturday_typical,
       saturday_total / nullif(monday_total, 0) AS weekend_ratio
FROM totals
