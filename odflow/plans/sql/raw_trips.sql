-- Both trip layouts in one shape: ids as INT, passengers as DOUBLE.
SELECT CAST(source_file AS VARCHAR) AS source_file,
       tpep_pickup_datetime AS pu, tpep_dropoff_datetime AS dro,
       CAST(PULocationID AS INT) AS pu_zone, CAST(DOLocationID AS INT) AS do_zone,
       fare_amount AS fare, trip_distance AS dist, CAST(passenger_count AS DOUBLE) AS pax
FROM taxi_trips
UNION ALL
SELECT CAST(source_file AS VARCHAR), tpep_pickup_datetime, tpep_dropoff_datetime,
       CAST(PULocationID AS INT), CAST(DOLocationID AS INT),
       fare_amount, trip_distance, CAST(passenger_count AS DOUBLE)
FROM taxi_trips_early
