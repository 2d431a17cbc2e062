-- Pickup zones ranked by trips within each day type, with share and running share.
SELECT day_type, PULocationID, trips,
       trips / SUM(trips) OVER (PARTITION BY day_type) AS share,
       CAST(dense_rank() OVER (PARTITION BY day_type ORDER BY trips DESC) AS INT) AS rank,
       SUM(trips) OVER (PARTITION BY day_type ORDER BY trips DESC, PULocationID
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         / SUM(trips) OVER (PARTITION BY day_type) AS cumulative_share
FROM (SELECT day_type, PULocationID, SUM(count)::BIGINT AS trips FROM trip_cube GROUP BY 1, 2)
