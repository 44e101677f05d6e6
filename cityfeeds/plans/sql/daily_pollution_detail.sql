-- Pollution rows with their UTC day, doubles rounded, unaggregated.
SELECT city, CAST(make_timestamp(timestamp * 1000000) AS DATE) AS day, timestamp,
       aqi,
       CAST(round(CAST(co AS DECIMAL(38,9)), 3) AS DOUBLE) AS co,
       CAST(round(CAST(no AS DECIMAL(38,9)), 3) AS DOUBLE) AS no,
       CAST(round(CAST(no2 AS DECIMAL(38,9)), 3) AS DOUBLE) AS no2,
       CAST(round(CAST(o3 AS DECIMAL(38,9)), 3) AS DOUBLE) AS o3,
       CAST(round(CAST(so2 AS DECIMAL(38,9)), 3) AS DOUBLE) AS so2,
       CAST(round(CAST(pm2_5 AS DECIMAL(38,9)), 3) AS DOUBLE) AS pm2_5,
       CAST(round(CAST(pm10 AS DECIMAL(38,9)), 3) AS DOUBLE) AS pm10,
       CAST(round(CAST(nh3 AS DECIMAL(38,9)), 3) AS DOUBLE) AS nh3
FROM pollution_raw
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
