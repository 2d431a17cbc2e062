-- The trip cube: cleaned trips of both layouts counted per date, hour and zone pair,
-- with calendar columns.  NaN is tested on the text form, which no scan filter rewrites.
WITH t AS (
  SELECT tpep_pickup_datetime AS pu, tpep_dropoff_datetime AS dro,
         CAST(PULocationID AS INT) AS PULocationID, CAST(DOLocationID AS INT) AS DOLocationID,
         fare_amount, trip_distance, CAST(passenger_count AS DOUBLE) AS passenger_count
  FROM taxi_trips
  UNION ALL
  SELECT tpep_pickup_datetime, tpep_dropoff_datetime, CAST(PULocationID AS INT), CAST(DOLocationID AS INT),
         fare_amount, trip_distance, CAST(passenger_count AS DOUBLE)
  FROM taxi_trips_early),
k AS (
  SELECT CAST(pu AS DATE) AS trip_date, CAST(hour(pu) AS INT) AS pickup_hour, PULocationID, DOLocationID
  FROM t
  WHERE fare_amount > 0 AND NOT CAST(fare_amount AS VARCHAR) IN ('nan', '-nan')
    AND trip_distance > 0 AND NOT CAST(trip_distance AS VARCHAR) IN ('nan', '-nan')
    AND passenger_count > 0 AND NOT CAST(passenger_count AS VARCHAR) IN ('nan', '-nan')
    AND dro > pu AND year(pu) BETWEEN 2023 AND 2025
    AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL),
c AS (SELECT trip_date, pickup_hour, PULocationID, DOLocationID, COUNT(*) AS count FROM k GROUP BY ALL)
SELECT trip_date, pickup_hour, PULocationID, DOLocationID,
       CAST(isodow(trip_date) - 1 AS INT) AS pickup_day,
       trip_date IN (DATE '2023-01-01', DATE '2023-01-02', DATE '2023-01-16', DATE '2023-02-20',
                     DATE '2023-05-29', DATE '2023-06-19', DATE '2023-07-04', DATE '2023-09-04',
                     DATE '2023-10-09', DATE '2023-11-10', DATE '2023-11-11', DATE '2023-11-23',
                     DATE '2023-12-25',
                     DATE '2024-01-01', DATE '2024-01-15', DATE '2024-02-19', DATE '2024-05-27',
                     DATE '2024-06-19', DATE '2024-07-04', DATE '2024-09-02', DATE '2024-10-14',
                     DATE '2024-11-11', DATE '2024-11-28', DATE '2024-12-25',
                     DATE '2025-01-01', DATE '2025-01-20', DATE '2025-02-17', DATE '2025-05-26',
                     DATE '2025-06-19', DATE '2025-07-04', DATE '2025-09-01', DATE '2025-10-13',
                     DATE '2025-11-11', DATE '2025-11-27', DATE '2025-12-25') AS is_public_holiday,
       CASE WHEN is_public_holiday THEN 'holiday'
            WHEN isodow(trip_date) IN (6, 7) THEN 'weekend' ELSE 'weekday' END AS day_type,
       CASE WHEN pickup_hour BETWEEN 5 AND 8 THEN 'morning_rush'
            WHEN pickup_hour BETWEEN 9 AND 11 THEN 'late_morning'
            WHEN pickup_hour BETWEEN 12 AND 13 THEN 'lunch'
            WHEN pickup_hour BETWEEN 14 AND 16 THEN 'afternoon'
            WHEN pickup_hour BETWEEN 17 AND 19 THEN 'evening_rush'
            WHEN pickup_hour BETWEEN 20 AND 22 THEN 'evening'
            ELSE 'night' END AS time_period,
       CAST(count AS BIGINT) AS count
FROM c
