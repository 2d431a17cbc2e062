-- Trips of each zone pair and time period, how many start within ten minutes of another one
-- of the pair, and their exact median and 90th percentile in minutes.  Copies count once.
WITH t AS (
  SELECT tpep_pickup_datetime AS pu, tpep_dropoff_datetime AS dro, CAST(PULocationID AS INT) AS PULocationID,
         CAST(DOLocationID AS INT) AS DOLocationID, fare_amount, trip_distance, CAST(passenger_count AS DOUBLE) AS passenger_count
  FROM (SELECT DISTINCT * FROM taxi_trips)
  UNION ALL
  SELECT tpep_pickup_datetime, tpep_dropoff_datetime, CAST(PULocationID AS INT), CAST(DOLocationID AS INT),
         fare_amount, trip_distance, CAST(passenger_count AS DOUBLE)
  FROM (SELECT DISTINCT * FROM taxi_trips_early)),
k AS (
  SELECT PULocationID, DOLocationID, pu, epoch_us(dro) - epoch_us(pu) AS length,
         LEAST(epoch_us(pu) - LAG(epoch_us(pu)) OVER pair, LEAD(epoch_us(pu)) OVER pair - epoch_us(pu)) AS gap
  FROM t
  WHERE fare_amount > 0 AND NOT CAST(fare_amount AS VARCHAR) IN ('nan', '-nan')
    AND trip_distance > 0 AND NOT CAST(trip_distance AS VARCHAR) IN ('nan', '-nan')
    AND passenger_count > 0 AND NOT CAST(passenger_count AS VARCHAR) IN ('nan', '-nan')
    AND dro > pu AND year(pu) BETWEEN 2023 AND 2025
    AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
  WINDOW pair AS (PARTITION BY PULocationID, DOLocationID ORDER BY pu))
SELECT PULocationID, DOLocationID,
       CASE WHEN hour(pu) BETWEEN 5 AND 8 THEN 'morning_rush' WHEN hour(pu) BETWEEN 9 AND 11 THEN 'late_morning'
            WHEN hour(pu) BETWEEN 12 AND 13 THEN 'lunch' WHEN hour(pu) BETWEEN 14 AND 16 THEN 'afternoon'
            WHEN hour(pu) BETWEEN 17 AND 19 THEN 'evening_rush' WHEN hour(pu) BETWEEN 20 AND 22 THEN 'evening' ELSE 'night' END AS time_period,
       COUNT(*) AS trips, COUNT(*) FILTER (WHERE gap <= 600000000) AS shareable_trips,
       COUNT(*) FILTER (WHERE gap <= 600000000) / COUNT(*) AS share,
       quantile_cont(length / 60000000.0::DOUBLE, 0.5) AS median_minutes, quantile_cont(length / 60000000.0::DOUBLE, 0.9) AS p90_minutes
FROM k GROUP BY ALL
