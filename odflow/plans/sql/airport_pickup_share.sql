-- Per month: trips, trips from airport zones and their share.
SELECT month, trips, airport_trips, airport_trips / trips AS share
FROM (
  SELECT CAST(date_trunc('month', c.trip_date) AS DATE) AS month,
         SUM(c.count)::BIGINT AS trips,
         COALESCE(SUM(c.count) FILTER (WHERE a.LocationID IS NOT NULL), 0)::BIGINT AS airport_trips
  FROM trip_cube c
  LEFT JOIN (SELECT DISTINCT CAST(LocationID AS INT) AS LocationID FROM taxi_zones_lookup
             WHERE lower(trim(service_zone)) IN ('airports', 'ewr')) a
    ON c.PULocationID = a.LocationID
  GROUP BY 1)
