-- Per delivered file: raw rows, rows failing each cleaning rule, rows kept.
SELECT source_file,
       COUNT(*)::BIGINT AS rows,
       (COUNT(*) FILTER (WHERE CAST(fare AS VARCHAR) IN ('nan', '-nan')))::BIGINT AS fare_nan,
       (COUNT(*) FILTER (WHERE fare IS NULL OR (NOT CAST(fare AS VARCHAR) IN ('nan', '-nan') AND fare <= 0)))::BIGINT AS fare_bad,
       (COUNT(*) FILTER (WHERE dist IS NULL OR CAST(dist AS VARCHAR) IN ('nan', '-nan') OR dist <= 0))::BIGINT AS distance_bad,
       (COUNT(*) FILTER (WHERE pax IS NULL))::BIGINT AS passengers_null,
       (COUNT(*) FILTER (WHERE NOT CAST(pax AS VARCHAR) IN ('nan', '-nan') AND pax <= 0))::BIGINT AS passengers_zero,
       (COUNT(*) FILTER (WHERE NOT (dro > pu)))::BIGINT AS order_bad,
       (COUNT(*) FILTER (WHERE year(pu) NOT BETWEEN 2023 AND 2025))::BIGINT AS year_bad,
       (COUNT(*) FILTER (WHERE pu_zone IS NULL OR do_zone IS NULL))::BIGINT AS zone_null,
       (COUNT(*) FILTER (WHERE fare > 0 AND NOT CAST(fare AS VARCHAR) IN ('nan', '-nan') AND dist > 0 AND NOT CAST(dist AS VARCHAR) IN ('nan', '-nan')
                          AND pax > 0 AND NOT CAST(pax AS VARCHAR) IN ('nan', '-nan') AND dro > pu
                          AND year(pu) BETWEEN 2023 AND 2025
                          AND pu_zone IS NOT NULL AND do_zone IS NOT NULL))::BIGINT AS kept
FROM raw_trips
GROUP BY source_file
