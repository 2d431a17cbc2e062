-- Each zone at its borough's centre (the lookup has no coordinates); exact borough match.
SELECT CAST(z.LocationID AS INT) AS LocationID, CAST(b.lat AS DOUBLE) AS lat, CAST(b.lon AS DOUBLE) AS lon, z.Borough
FROM taxi_zones_lookup z
JOIN (VALUES ('Manhattan', 40.7831, -73.9712), ('Brooklyn', 40.6782, -73.9442),
             ('Queens', 40.7282, -73.7949), ('Bronx', 40.8448, -73.8648),
             ('Staten Island', 40.5795, -74.1502), ('EWR', 40.6895, -74.1745)) b(borough, lat, lon)
  ON z.Borough = b.borough
