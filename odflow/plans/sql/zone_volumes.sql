-- Trips per pickup zone and per dropoff zone.
SELECT 'pickup' AS side, PULocationID AS LocationID, SUM(count)::BIGINT AS volume FROM trip_cube GROUP BY 2
UNION ALL
SELECT 'dropoff', DOLocationID, SUM(count)::BIGINT FROM trip_cube GROUP BY 2
