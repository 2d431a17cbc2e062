-- Pickups per zone and date beside the median of the same weekday in the four weeks before and after.
WITH d AS (SELECT PULocationID, trip_date, SUM(count)::BIGINT AS trips FROM trip_cube GROUP BY ALL),
s AS (SELECT MIN(trip_date) AS first, MAX(trip_date) AS last FROM d),
g AS (
  SELECT z.PULocationID, CAST(u.day AS DATE) AS trip_date
  FROM (SELECT DISTINCT PULocationID FROM d) z, s, unnest(generate_series(s.first, s.last, INTERVAL 1 DAY)) AS u(day)),
a AS (
  SELECT g.PULocationID, g.trip_date, median(COALESCE(d.trips, 0)) AS expected
  FROM g, s, (SELECT unnest([-28, -21, -14, -7, 7, 14, 21, 28]) AS step) o
  LEFT JOIN d ON d.PULocationID = g.PULocationID AND d.trip_date = g.trip_date + CAST(o.step AS INT)
  WHERE g.trip_date + CAST(o.step AS INT) BETWEEN s.first AND s.last
  GROUP BY ALL)
SELECT g.PULocationID, g.trip_date, COALESCE(d.trips, 0) AS trips, a.expected::DOUBLE AS expected,
       COALESCE(abs(COALESCE(d.trips, 0) - a.expected) > 4 * sqrt(GREATEST(a.expected, 1)), FALSE) AS is_unusual
FROM g LEFT JOIN d USING (PULocationID, trip_date) LEFT JOIN a USING (PULocationID, trip_date)
WHERE d.trips > 0 OR a.expected > 0
