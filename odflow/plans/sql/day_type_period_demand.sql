-- Mean daily trips per (day type, time period) over days of that type with trips.
SELECT c.day_type, c.time_period, d.days, SUM(c.count)::BIGINT AS trips,
       SUM(c.count) / d.days AS mean_daily_trips
FROM trip_cube c
JOIN (SELECT day_type, COUNT(DISTINCT trip_date)::BIGINT AS days FROM trip_cube GROUP BY 1) d
  ON c.day_type = d.day_type
GROUP BY c.day_type, c.time_period, d.days
