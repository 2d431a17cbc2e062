-- Vertices from State Plane feet to degrees (inverse Lambert conic on GRS 1980, latitude by
-- fixed-point iteration) and to spherical Web Mercator metres.
WITH k0 AS (
  SELECT 6378137.0::DOUBLE AS a,
         sqrt(2 * (1 / 298.257222101::DOUBLE) - (1 / 298.257222101::DOUBLE) ^ 2) AS e,
         radians(40 + 40 / 60.0::DOUBLE) AS p1, radians(41 + 2 / 60.0::DOUBLE) AS p2,
         radians(40 + 10 / 60.0::DOUBLE) AS p0, -74.0::DOUBLE AS lon0,
         984250.0::DOUBLE * 0.3048006096012192::DOUBLE AS fe, 0.3048006096012192::DOUBLE AS ft),
k1 AS (
  SELECT *, cos(p1) / sqrt(1 - (e * sin(p1)) ^ 2) AS m1, cos(p2) / sqrt(1 - (e * sin(p2)) ^ 2) AS m2,
         tan(pi() / 4 - p1 / 2) / ((1 - e * sin(p1)) / (1 + e * sin(p1))) ^ (e / 2) AS t1,
         tan(pi() / 4 - p2 / 2) / ((1 - e * sin(p2)) / (1 + e * sin(p2))) ^ (e / 2) AS t2,
         tan(pi() / 4 - p0 / 2) / ((1 - e * sin(p0)) / (1 + e * sin(p0))) ^ (e / 2) AS t0
  FROM k0),
k2 AS (SELECT *, (ln(m1) - ln(m2)) / (ln(t1) - ln(t2)) AS n FROM k1),
k AS (SELECT *, a * m1 / (n * t1 ^ n) AS af, a * m1 / (n * t1 ^ n) * t0 ^ n AS rho0 FROM k2),
v AS (SELECT DISTINCT ON (feature_id, ring, seq) * FROM taxi_zone_shapes ORDER BY feature_id, ring, seq),
s AS (
  SELECT v.feature_id, v.ring, v.seq, v.LocationID, k.e, k.n, k.lon0,
         v.x * k.ft - k.fe AS xm, k.rho0 - v.y * k.ft AS ym, k.af
  FROM v, k),
c AS (
  SELECT *, (sqrt(xm * xm + ym * ym) / af) ^ (1 / n) AS t,
         degrees(atan2(xm, ym) / n) + lon0 AS longitude FROM s),
i0 AS (SELECT *, pi() / 2 - 2 * atan(t) AS phi FROM c),
i1 AS (SELECT * REPLACE (pi() / 2 - 2 * atan(t * ((1 - e * sin(phi)) / (1 + e * sin(phi))) ^ (e / 2)) AS phi) FROM i0),
i2 AS (SELECT * REPLACE (pi() / 2 - 2 * atan(t * ((1 - e * sin(phi)) / (1 + e * sin(phi))) ^ (e / 2)) AS phi) FROM i1),
i3 AS (SELECT * REPLACE (pi() / 2 - 2 * atan(t * ((1 - e * sin(phi)) / (1 + e * sin(phi))) ^ (e / 2)) AS phi) FROM i2),
i4 AS (SELECT * REPLACE (pi() / 2 - 2 * atan(t * ((1 - e * sin(phi)) / (1 + e * sin(phi))) ^ (e / 2)) AS phi) FROM i3),
i5 AS (SELECT * REPLACE (pi() / 2 - 2 * atan(t * ((1 - e * sin(phi)) / (1 + e * sin(phi))) ^ (e / 2)) AS phi) FROM i4),
i6 AS (SELECT * REPLACE (pi() / 2 - 2 * atan(t * ((1 - e * sin(phi)) / (1 + e * sin(phi))) ^ (e / 2)) AS phi) FROM i5),
i7 AS (SELECT * REPLACE (pi() / 2 - 2 * atan(t * ((1 - e * sin(phi)) / (1 + e * sin(phi))) ^ (e / 2)) AS phi) FROM i6),
i8 AS (SELECT * REPLACE (pi() / 2 - 2 * atan(t * ((1 - e * sin(phi)) / (1 + e * sin(phi))) ^ (e / 2)) AS phi) FROM i7)
SELECT feature_id, ring, seq, LocationID, longitude, degrees(phi) AS latitude,
       6378137.0::DOUBLE * radians(longitude) AS merc_x,
       6378137.0::DOUBLE * ln(tan(pi() / 4 + phi / 2)) AS merc_y
FROM i8
