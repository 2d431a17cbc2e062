-- One area centroid per zone in degrees: shoelace sums per ring in Web Mercator relative
-- to the ring's first vertex, shells positive and holes negative, zero-area zones dropped.
WITH p AS (SELECT v.*, s.is_hole FROM reproject_vertices v
           JOIN (SELECT DISTINCT feature_id, ring, seq, is_hole FROM taxi_zone_shapes) s
             USING (feature_id, ring, seq)),
o AS (
  SELECT *, merc_x - first_value(merc_x) OVER w AS px, merc_y - first_value(merc_y) OVER w AS py,
         first_value(merc_x) OVER w AS ox, first_value(merc_y) OVER w AS oy,
         COALESCE(lead(merc_x) OVER w - first_value(merc_x) OVER w, 0.0) AS qx,
         COALESCE(lead(merc_y) OVER w - first_value(merc_y) OVER w, 0.0) AS qy
  FROM p WINDOW w AS (PARTITION BY feature_id, ring ORDER BY seq)),
r AS (
  SELECT LocationID, feature_id, ring, bool_or(is_hole) AS is_hole, any_value(ox) AS ox, any_value(oy) AS oy,
         SUM(px * qy - qx * py) AS a2,
         SUM((px + qx) * (px * qy - qx * py)) AS mx, SUM((py + qy) * (px * qy - qx * py)) AS my
  FROM o GROUP BY 1, 2, 3),
ra AS (
  SELECT LocationID, CASE WHEN is_hole THEN -abs(a2) / 2 ELSE abs(a2) / 2 END AS area,
         ox + mx / (3 * a2) AS cx, oy + my / (3 * a2) AS cy
  FROM r WHERE abs(a2) / 2 >= 1e-3),
z AS (
  SELECT LocationID, SUM(area) AS area, SUM(area * cx) / SUM(area) AS x, SUM(area * cy) / SUM(area) AS y
  FROM ra GROUP BY 1 HAVING SUM(area) >= 1e-3)
SELECT CAST(LocationID AS INT) AS LocationID,
       degrees(2 * atan(exp(y / 6378137.0::DOUBLE)) - pi() / 2) AS latitude,
       degrees(x / 6378137.0::DOUBLE) AS longitude
FROM z
