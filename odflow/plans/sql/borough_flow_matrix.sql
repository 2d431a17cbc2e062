-- Trips between pickup and dropoff boroughs.
SELECT COALESCE(p.borough, 'Unknown') AS pickup_borough,
       COALESCE(d.borough, 'Unknown') AS dropoff_borough,
       SUM(c.count)::BIGINT AS trips
FROM trip_cube c
LEFT JOIN zone_borough p ON c.PULocationID = p.LocationID
LEFT JOIN zone_borough d ON c.DOLocationID = d.LocationID
GROUP BY 1, 2
