-- z-scores of located pickup zones: unweighted mean, population deviation, scale 1 if 0.
SELECT LocationID,
       (latitude - AVG(latitude) OVER ()) / COALESCE(NULLIF(stddev_pop(latitude) OVER (), 0), 1) AS z_lat,
       (longitude - AVG(longitude) OVER ()) / COALESCE(NULLIF(stddev_pop(longitude) OVER (), 0), 1) AS z_lon
FROM located_zone_volumes WHERE side = 'pickup'
