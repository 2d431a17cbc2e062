-- Pickups per time period and pickup zone.
SELECT time_period, PULocationID, SUM(count)::BIGINT AS total_pickups FROM trip_cube GROUP BY 1, 2
