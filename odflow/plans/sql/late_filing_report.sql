-- Kept trips per (file month, pickup month) and the months between them.
SELECT file_month, pickup_month,
       CAST((CAST(left(file_month, 4) AS INT) * 12 + CAST(right(file_month, 2) AS INT))
          - (CAST(left(pickup_month, 4) AS INT) * 12 + CAST(right(pickup_month, 2) AS INT)) AS INT) AS months_late,
       trips
FROM (
  SELECT regexp_extract(source_file, 'tripdata_(\d{4}-\d{2})', 1) AS file_month,
         strftime(pu, '%Y-%m') AS pickup_month, COUNT(*)::BIGINT AS trips
  FROM raw_trips
  WHERE fare > 0 AND NOT CAST(fare AS VARCHAR) IN ('nan', '-nan') AND dist > 0 AND NOT CAST(dist AS VARCHAR) IN ('nan', '-nan')
    AND pax > 0 AND NOT CAST(pax AS VARCHAR) IN ('nan', '-nan') AND dro > pu AND year(pu) BETWEEN 2023 AND 2025
    AND pu_zone IS NOT NULL AND do_zone IS NOT NULL
  GROUP BY 1, 2)
