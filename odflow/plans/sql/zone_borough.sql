-- Each lookup zone's borough, trimmed and matched ignoring case; else 'Unknown'.
SELECT CAST(LocationID AS INT) AS LocationID,
       CASE lower(trim(Borough))
            WHEN 'manhattan' THEN 'Manhattan' WHEN 'queens' THEN 'Queens'
            WHEN 'brooklyn' THEN 'Brooklyn' WHEN 'bronx' THEN 'Bronx'
            WHEN 'staten island' THEN 'Staten Island' WHEN 'ewr' THEN 'EWR'
            WHEN 'unknown' THEN 'Unknown' ELSE 'Unknown' END AS borough
FROM taxi_zones_lookup
