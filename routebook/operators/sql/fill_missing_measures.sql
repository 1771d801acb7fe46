-- uses: attach_route_metrics
SELECT * REPLACE (coalesce(probeg, 0) AS probeg,
                  coalesce(probeg_rt, 0) AS probeg_rt,
                  coalesce(shape_dist_traveled, 0) AS shape_dist_traveled,
                  coalesce(shape_dist_traveled_rt, 0) AS shape_dist_traveled_rt)
FROM attach_route_metrics
