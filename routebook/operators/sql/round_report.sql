-- uses: operating_profile
SELECT * REPLACE (
  round_even(avg_speed * 100, 0) / 100 AS avg_speed,
  round_even(avg_speed_sat * 100, 0) / 100 AS avg_speed_sat,
  round_even(interval_morning * 100, 0) / 100 AS interval_morning,
  round_even(interval_day * 100, 0) / 100 AS interval_day,
  round_even(interval_evening * 100, 0) / 100 AS interval_evening,
  round_even(interval_night * 100, 0) / 100 AS interval_night,
  round_even(interval_satmorning * 100, 0) / 100 AS interval_satmorning,
  round_even(interval_satday * 100, 0) / 100 AS interval_satday,
  round_even(interval_satevening * 100, 0) / 100 AS interval_satevening,
  round_even(interval_satnight * 100, 0) / 100 AS interval_satnight,
  round_even(probeg * 100, 0) / 100 AS probeg,
  round_even(probeg_rt * 100, 0) / 100 AS probeg_rt,
  round_even(shape_dist_traveled * 100, 0) / 100 AS shape_dist_traveled,
  round_even(shape_dist_traveled_rt * 100, 0) / 100 AS shape_dist_traveled_rt,
  round_even(km_day * 100, 0) / 100 AS km_day,
  round_even(hr_day * 100, 0) / 100 AS hr_day)
FROM operating_profile
