-- The user's route attributes, once for every feed of their publisher.
SELECT feed_id, route_id, row_no AS routedata_row_no, operator,
       if(isfinite(fare), fare, NULL) AS fare, vehicle_capacity, remarks
FROM feeds JOIN routedata USING (publisher_id)
